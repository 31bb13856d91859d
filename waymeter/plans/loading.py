"""Jobs that load and compact a table directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from waymeter.execution import run_concurrently, materialize_lookup, union_all
from waymeter.functions.lines import is_valid_line
from waymeter.functions.sql import aliased_exprs
from waymeter.operators.coverage import select_athlete_ids
from waymeter.plans.results import PARTIALLY_MATCHED_PROPERTIES
from waymeter.schemas import (
    ACTIVITIES,
    ACTIVITY_DOCS,
    APPLICATION_TABLES,
    ATHLETES,
    PROCESSING_LEDGER,
    PAIR_KEY,
    ROUTES,
    Table,
)
from waymeter.sources.clustering import cluster_rows
from waymeter.sources.export import check_schema, scan_table
from waymeter.sources.layers import Layer
from waymeter.sources.snapshots import Change, Snapshot

FAILED_CHECKS = Table(
    "failed_checks",
    {"table_name": "string", "check_name": "string", "row_id": "string"},
)


def load_snapshot(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    with_documents: bool = False,
) -> DataFrame:
    """Load the exported tables into the table directory and run data quality checks.

    A missing or wrongly typed column fails the job. Orphaned foreign keys and invalid tracks do
    not: all rows are loaded unchanged, and the ids of failing rows are written to ``failed_checks``.
    Returns row counts per table and per check.

    Rows are clustered by id, so an event batch reads little more than the rows it references.
    ``with_documents`` stores the fetched documents the same way; later jobs then read that copy.
    """
    run_concurrently(
        spark,
        *(partial(check_schema, spark, source, table) for table in APPLICATION_TABLES),
    )
    source_dfs = {
        table: scan_table(spark, source, table) for table in APPLICATION_TABLES
    }
    failures_by_check = _find_failing_rows(source_dfs)
    failures_df = union_all(
        *(
            df.selectExpr(
                *_build_check_labels(table, check_name), "string(id) AS row_id"
            )
            for (table, check_name), df in failures_by_check.items()
        )
    )
    output_dfs = source_dfs | {FAILED_CHECKS: failures_df}
    if with_documents:
        output_dfs[ACTIVITY_DOCS] = scan_table(spark, source, ACTIVITY_DOCS)
    changes = {
        table: Change.replace(cluster_rows(table, df))
        for table, df in output_dfs.items()
    }
    snapshot = Snapshot.open(spark, source, output).commit(
        changes, PARTIALLY_MATCHED_PROPERTIES
    )

    row_count_dfs = (
        snapshot.read(table).selectExpr(
            *_build_check_labels(table, "rows"), "count(*) AS row_count"
        )
        for table in source_dfs
    )
    failure_counts_sql = ", ".join(
        f"""struct({", ".join(_build_check_labels(table, check_name))},
            count_if(table_name = '{table.name}' AND check_name = '{check_name}') AS row_count)"""
        for table, check_name in failures_by_check
    )
    failure_counts_df = snapshot.read(FAILED_CHECKS).selectExpr(
        f"array({failure_counts_sql}) AS counts"
    )
    return union_all(*row_count_dfs, failure_counts_df.selectExpr("inline(counts)"))


def _build_check_labels(table: Table, check_name: str) -> list[str]:
    return [f"'{table.name}' AS table_name", f"'{check_name}' AS check_name"]


def _find_failing_rows(
    table_dfs: dict[Table, DataFrame],
) -> dict[tuple[Table, str], DataFrame]:
    routes_df = table_dfs[ROUTES]
    activities_df = table_dfs[ACTIVITIES]
    ledger_df = table_dfs[PROCESSING_LEDGER]
    with_track_df = activities_df.filter("summary_track IS NOT NULL")
    activity_ids_df = activities_df.selectExpr("id AS activity_id")
    pair_counts_df = ledger_df.groupBy(*PAIR_KEY).agg(
        *aliased_exprs(first_id="min(id)", rows="count(*)")
    )
    duplicates_df = ledger_df.join(
        materialize_lookup(pair_counts_df.filter("rows > 1")), PAIR_KEY
    )
    return {
        (ROUTES, "unusable_track"): routes_df.filter(f"NOT {is_valid_line('track')}"),
        (ACTIVITIES, "null_track"): activities_df.filter("summary_track IS NULL"),
        (ACTIVITIES, "unusable_track"): with_track_df.filter(
            f"NOT {is_valid_line('summary_track')}"
        ),
        (ACTIVITIES, "missing_athlete"): activities_df.join(
            select_athlete_ids(table_dfs[ATHLETES]), "athlete_id", "anti"
        ),
        (PROCESSING_LEDGER, "missing_activity"): ledger_df.join(
            activity_ids_df, "activity_id", "anti"
        ),
        (PROCESSING_LEDGER, "missing_route"): ledger_df.join(
            routes_df, ledger_df.route_id == routes_df.id, "anti"
        ),
        (PROCESSING_LEDGER, "repeated_pair"): duplicates_df.filter("id != first_id"),
    }


def compact_tables(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Compact each table in a directory into a single layer of plain Parquet and return the paths.

    Compaction makes reads cheaper, drops logically deleted rows from the current version, and lets
    other tools read the returned paths directly.
    """
    snapshot = Snapshot.open(spark, source, output)
    changes = {
        table: Change.replace(cluster_rows(table, snapshot.read(table)))
        for table, layers in snapshot.tables.items()
        if len(layers) > 1 or len(_get_layer_dirs(layers)) > 1
    }
    compacted_snapshot = snapshot.commit(changes)
    paths = [
        (table.name, compacted_snapshot.locate(path))
        for table, layers in compacted_snapshot.tables.items()
        for path in _get_layer_dirs(layers)
    ]
    return spark.createDataFrame(paths, "table_name string, path string")


def _get_layer_dirs(layers: list[Layer]) -> set[str]:
    return {path.partition("/bucket=")[0] for layer in layers for path in layer.adds}


# DuckDB SQL equivalent of the `load_snapshot` report. The tests compare the two.
SNAPSHOT_CHECKS_SQL = """
WITH tracks AS (
    SELECT 'routes' AS owner, track FROM routes
    UNION ALL SELECT 'activities', summary_track FROM activities WHERE summary_track IS NOT NULL
), unusable AS (
    SELECT owner FROM tracks
    WHERE NOT coalesce(
        len([p FOR p IN track IF abs(p.lon) <= 180 AND abs(p.lat) <= 85]) = len(track)
        AND len([p FOR p IN track IF p != track[1]]) > 0, false)
)
SELECT 'athletes' AS table_name, 'rows' AS check_name, count(*) AS row_count FROM athletes
UNION ALL SELECT 'routes', 'rows', count(*) FROM routes
UNION ALL SELECT 'activities', 'rows', count(*) FROM activities
UNION ALL SELECT 'processing', 'rows', count(*) FROM processing
UNION ALL SELECT 'routes', 'unusable_track', count(*) FROM unusable WHERE owner = 'routes'
UNION ALL SELECT 'activities', 'unusable_track', count(*) FROM unusable WHERE owner = 'activities'
UNION ALL SELECT 'activities', 'null_track', count(*) FROM activities WHERE summary_track IS NULL
UNION ALL SELECT 'activities', 'missing_athlete', count(*) FROM activities
    WHERE athlete_id NOT IN (SELECT id FROM athletes)
UNION ALL SELECT 'processing', 'missing_activity', count(*) FROM processing
    WHERE activity_id NOT IN (SELECT id FROM activities)
UNION ALL SELECT 'processing', 'missing_route', count(*) FROM processing
    WHERE route_id NOT IN (SELECT id FROM routes)
UNION ALL SELECT 'processing', 'repeated_pair', count(*) - count(DISTINCT (activity_id, route_id))
    FROM processing
"""
