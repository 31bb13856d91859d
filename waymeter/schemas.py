"""Declared schemas of the input tables and of the tables that several jobs share."""

from collections.abc import Collection
from dataclasses import dataclass, field

POINT_TYPE = "struct<lon:double,lat:double>"
LINE_TYPE = f"array<{POINT_TYPE}>"

PAIR_KEY = ["activity_id", "route_id"]
ATHLETE_ROUTE_KEY = ["athlete_id", "route_id"]

# Columns that can identify a row's owner, most direct first.
_OWNER_COLUMNS = ("athlete_id", "owner_id", "activity_id")


@dataclass(frozen=True)
class Table:
    """A table definition, identified by its name. Rows are replaced or deleted by ``key``.

    To enable file skipping, data is hash-bucketed on the ``bucket_by`` column or sorted by
    ``cluster_by``.
    """

    name: str
    columns: dict[str, str] = field(compare=False)
    key: tuple[str, ...] = field(default=(), compare=False)
    bucket_by: str | None = field(default=None, compare=False)
    cluster_by: str | None = field(default=None, compare=False)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def owned_by(self) -> str | None:
        """The column used to find an athlete's rows for erasure, if there is one."""
        return next((name for name in _OWNER_COLUMNS if name in self.columns), None)

    def removals(self, delete_key: str, available_columns: Collection[str]) -> "Table":
        """Return the tombstone schema: the ``delete_key`` columns and, if available, the owner.

        The owner is recorded because deleted rows may be compacted away long before an erasure
        needs to find the data derived from them.
        """
        return self.only(
            *delete_key.split(),
            also=(self.owned_by,) if self.owned_by in available_columns else (),
        )

    def only(self, *key: str, also: tuple[str, ...] = ()) -> "Table":
        """Project the table onto new ``key`` columns plus the non-key columns in ``also``."""
        return Table(
            self.name, {name: self.columns[name] for name in (*key, *also)}, key
        )


ATHLETES = Table("athletes", {"id": "bigint"}, key=("id",), cluster_by="id")

ROUTES = Table("routes", {"id": "string", "track": LINE_TYPE}, key=("id",))

ACTIVITIES = Table(
    "activities",
    {
        "id": "bigint",
        "athlete_id": "bigint",
        "name": "string",
        "distance": "double",
        "moving_time": "bigint",
        "elapsed_time": "bigint",
        "total_elevation_gain": "double",
        "activity_type": "string",
        "start_date": "timestamp",
        "local_tz": "string",
        "summary_track": LINE_TYPE,
        "start_latlng": POINT_TYPE,
        "end_latlng": POINT_TYPE,
        "elev_high": "double",
        "elev_low": "double",
        "external_id": "string",
    },
    key=("id",),
    cluster_by="id",
)

# The work queue: each row is a request to match one activity against one route.
PROCESSING_LEDGER = Table(
    "processing",
    {
        "id": "string",
        "activity_id": "bigint",
        "route_id": "string",
        "processed": "boolean",
        "processing_started_at": "timestamp",
        "created_at": "timestamp",
    },
    key=("id",),
    cluster_by="activity_id",
)

RAW_EVENTS = Table(
    "raw_events",
    {"seq": "bigint", "received_at": "timestamp", "body": "string"},
    key=("seq",),
)

ACTIVITY_DOCS = Table(
    "activity_docs",
    {
        "fetch_id": "bigint",
        "activity_id": "bigint",
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
    key=("fetch_id",),
    cluster_by="activity_id",
)

# A later export of the routes, with every saved version of each.
REVISED_ROUTES = Table(
    "revised_routes",
    {"revision_id": "bigint", "route_id": "string", "track": LINE_TYPE},
    key=("revision_id",),
)

APPLICATION_TABLES = (ATHLETES, ROUTES, ACTIVITIES, PROCESSING_LEDGER)
INPUT_TABLES = (*APPLICATION_TABLES, RAW_EVENTS, ACTIVITY_DOCS, REVISED_ROUTES)

# The next three tables hold per-activity results. An activity's rows are deleted together.
RELEVANCE = Table(
    "relevant_activities",
    {"activity_id": "bigint", "route_id": "string", "relevant": "boolean"},
    key=("activity_id",),
)

INTERSECTIONS = Table(
    "intersections",
    {
        "id": "string",
        "activity_id": "bigint",
        "route_id": "string",
        "piece_no": "int",
        "intersection_track": LINE_TYPE,
        "is_closed": "boolean",
        "length_m": "double",
    },
    key=("activity_id",),
)

SECTIONS = Table(
    "route_sections",
    {
        "activity_id": "bigint",
        "route_id": "string",
        "piece_no": "int",
        "start_frac": "double",
        "end_frac": "double",
        "start_m": "double",
        "end_m": "double",
        "section_track": LINE_TYPE,
        "athlete_id": "bigint",
    },
    key=("activity_id",),
    bucket_by="athlete_id",
)

PER_ACTIVITY_RESULT_TABLES = (RELEVANCE, INTERSECTIONS, SECTIONS)

ROUTE_STATS = Table(
    "route_stats",
    {"route_id": "string", "athlete_id": "bigint", "covered_length": "double"},
    key=("route_id", "athlete_id"),
)

REJECTED_EVENTS = Table(
    "rejected_events",
    {"seq": "bigint", "body": "string", "reason": "string"},
    key=("seq",),
)
