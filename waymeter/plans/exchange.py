"""Bulk export and import of routes and activities to and from a spatial database via dump files.

No connection is needed: the database bulk-copies the files itself, which is far faster than
transferring rows over JDBC. Each task converts its own rows, so tracks are not shuffled in either
direction, except to cluster the loaded activities.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from waymeter.execution import (
    run_concurrently,
    materialize_lookup,
    repartition_small_scan,
    union_all,
)
from waymeter.functions import ewkb
from waymeter.plans.results import PARTIALLY_MATCHED_PROPERTIES
from waymeter.schemas import ACTIVITIES, ROUTES, Table
from waymeter.sources import files
from waymeter.sources.clustering import cluster_rows
from waymeter.sources.dumps import read_dump, get_spatial_columns, write_dump
from waymeter.sources.snapshots import Change, Snapshot

SPATIAL_TABLES = (ROUTES, ACTIVITIES)

_VALUE_KEY = ["table_name", "row_id", "column_name"]
_REJECTED_GEOMETRY_FILE = "rejected_geometry.parquet"


def dump_spatial_tables(spark: SparkSession, tables: str, dump: str) -> DataFrame:
    """Export routes and activities as CSV, with geometry encoded as EWKB.

    ``tables`` is a table directory or a directory of input tables. The directories ``routes.csv``
    and ``activities.csv`` are created under ``dump`` and must not already exist. Single-vertex
    lines and values with a null or non-finite coordinate are exported as null. These rejected values
    are written alongside the tables and returned, each with its table, row, column and ``reason``.
    """
    snapshot = Snapshot.open(spark, None, tables)
    snapshot = snapshot if snapshot.version else replace(snapshot, source=tables)
    table_dfs = {
        table: repartition_small_scan(snapshot.read(table), "id")
        for table in SPATIAL_TABLES
    }
    values_df = union_all(
        *(
            _extract_spatial_values(table, table_dfs[table], reason=ewkb.flaw)
            for table in table_dfs
        )
    )
    rejected_df = values_df.filter("reason IS NOT NULL")
    rejected_path = f"{dump.rstrip('/')}/{_REJECTED_GEOMETRY_FILE}"
    write_tasks = (
        partial(write_dump, table_dfs[table], dump, table) for table in table_dfs
    )
    run_concurrently(
        spark, *write_tasks, partial(rejected_df.write.parquet, rejected_path)
    )
    return spark.read.schema(rejected_df.schema).parquet(rejected_path)


def load_spatial_tables(spark: SparkSession, tables: str, dump: str) -> DataFrame:
    """Overwrite the routes and activities in the table directory ``tables`` from a dump.

    ``routes.csv`` and ``activities.csv`` may be files or directories. Both tables are committed
    atomically, so neither changes if any value fails to parse. Stored match results are not
    recomputed; run ``route_coverage`` for that. Returns the row count of each table.
    """
    changes = {
        table: Change.replace(
            cluster_rows(table, read_dump(spark, dump, table).drop("dumped"))
        )
        for table in SPATIAL_TABLES
    }
    snapshot = Snapshot.open(spark, None, tables).commit(
        changes, PARTIALLY_MATCHED_PROPERTIES
    )
    row_count_dfs = (
        snapshot.read(table).selectExpr(
            f"'{table.name}' AS table_name", "count(*) AS row_count"
        )
        for table in SPATIAL_TABLES
    )
    return union_all(*row_count_dfs)


def exchange_spatial_tables(
    spark: SparkSession, source: str, output: str | None = None, dump: str | None = None
) -> DataFrame:
    """Dump the routes and activities of ``source``, and load that dump into ``output``.

    Returns one row per point or line, with its ``status`` ('ok', 'null' or 'rejected'), the
    ``ewkb`` text in the dump, and the ``vertices`` decoded from that text.
    """
    dump = files.resolve_output_dir(spark, dump)
    rejected_df = dump_spatial_tables(spark, source, dump).select(*_VALUE_KEY, "reason")
    load_spatial_tables(spark, files.resolve_output_dir(spark, output), dump)
    value_dfs = (
        _extract_spatial_values(
            table,
            read_dump(spark, dump, table),
            ewkb=lambda col_name, _: f"dumped.{col_name}",
        )
        for table in SPATIAL_TABLES
    )
    joined_df = union_all(*value_dfs).join(
        materialize_lookup(rejected_df), _VALUE_KEY, "left"
    )
    status_expr = "nvl2(ewkb, 'ok', nvl2(reason, 'rejected', 'null')) AS status"
    return joined_df.selectExpr(*_VALUE_KEY, status_expr, "ewkb", "vertices")


def _extract_spatial_values(
    table: Table, df: DataFrame, **extra_fields: Callable[[str, str], str]
) -> DataFrame:
    """Unpivot the spatial columns into one row per value, with its ``vertices``.

    Each of ``extra_fields`` builds a SQL expression from the spatial column's name and type.
    """

    def build_struct_expr(col_name: str, col_type: str) -> str:
        field_builders = {"vertices": ewkb.as_vertices} | extra_fields
        field_exprs = (
            f"{build_expr(col_name, col_type)} AS {field}"
            for field, build_expr in field_builders.items()
        )
        return f"struct('{col_name}' AS column_name, {', '.join(field_exprs)})"

    structs_sql = ", ".join(
        build_struct_expr(*column) for column in get_spatial_columns(table).items()
    )
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        "string(id) AS row_id",
        f"inline(array({structs_sql}))",
    )
