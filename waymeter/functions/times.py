"""Time expressions that do not depend on the session's time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_US = 1_000_000
HOUR_US = 3600 * SECOND_US
DAY_US = 24 * HOUR_US


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal, treating naive datetimes as UTC."""
    return F.lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))


def period_index(timestamp: str, period_us: int) -> str:
    """Return the number of periods from the Unix epoch to a timestamp, rounded down."""
    micros = f"unix_micros({timestamp})"
    return f"(({micros} - pmod({micros}, {period_us})) DIV {period_us})"


def utc_date(timestamp: str) -> str:
    return f"date_from_unix_date(int({period_index(timestamp, DAY_US)}))"


def utc_month(timestamp: str) -> str:
    """Return the first day of a timestamp's month in UTC."""
    return f"trunc({utc_date(timestamp)}, 'month')"
