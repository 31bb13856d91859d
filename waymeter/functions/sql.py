"""Helpers for building Spark SQL expression strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The window frame of all rows before the current one.
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def aliased_exprs(**expressions: str) -> list[Column]:
    """Build aliased columns from SQL strings, for methods such as ``agg`` that need columns."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in expressions.items()]


def double(value: float) -> str:
    """Format a double literal. Spark would parse a bare ``0.5`` as a decimal."""
    return f"{float(value)!r}D"


def unit_clamp(value: str) -> str:
    """Clamp ``value`` to the range [0, 1]."""
    return f"least(1D, greatest(0D, {value}))"


def finite_or_null(value: str) -> str:
    """Replace ``value`` with null where it is NaN or infinite."""
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def let(name: str, fields: dict[str, str], body: str) -> str:
    """Evaluate ``fields`` once and bind them as ``name.field`` in ``body``."""
    struct_args = ", ".join(f"'{field}', {value}" for field, value in fields.items())
    return f"transform(array(named_struct({struct_args})), {name} -> {body})[0]"
