"""Read and write tables in the CSV format of a relational database's bulk ``COPY``, with a header.

Null is an empty field and an empty string is ``""``. Quotes are escaped by doubling. Quoted fields
can contain line breaks, so files are not splittable. Points and lines are encoded as EWKB.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymeter.functions import ewkb
from waymeter.schemas import LINE_TYPE, POINT_TYPE, Table

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSx",
}

# The parser drops the `charToEscapeQuoteEscaping` character, which defaults to NUL.
_CSV_READ_OPTIONS = {
    "multiLine": True,
    "enforceSchema": False,
    "charToEscapeQuoteEscaping": '"',
}


def get_spatial_columns(table: Table) -> dict[str, str]:
    return {
        name: data_type
        for name, data_type in table.columns.items()
        if data_type in (POINT_TYPE, LINE_TYPE)
    }


def get_dump_path(dump: str, table: Table) -> str:
    return f"{dump.rstrip('/')}/{table.name}.csv"


def write_dump(rows: DataFrame, dump: str, table: Table) -> None:
    """Write a table to a new CSV directory. Geometries flagged by ``ewkb.flaw`` become null."""
    spatial_columns = get_spatial_columns(table).items()
    sanitized = {
        name: F.expr(f"nvl2({ewkb.flaw(name, data_type)}, NULL, {name})")
        for name, data_type in spatial_columns
    }
    encoded = {
        name: ewkb.to_ewkb(name, data_type) for name, data_type in spatial_columns
    }
    writer = (
        rows.select(*table.columns).withColumns(sanitized).withColumns(encoded).write
    )
    writer.options(**_CSV_OPTIONS, **_TIMESTAMP_OPTIONS).csv(get_dump_path(dump, table))


def read_dump(spark: SparkSession, dump: str, table: Table) -> DataFrame:
    """Read a table dump with its declared schema, keeping the raw strings in the ``dumped`` struct.

    The job fails on a header mismatch, a row with the wrong number of fields or an unparseable
    value. An empty point, which has NaN coordinates, is read as null.
    """
    # Spark would also read `""` as null unless `nullValue` is a sentinel absent from the data.
    options = _CSV_OPTIONS | _CSV_READ_OPTIONS | {"nullValue": uuid.uuid4().hex}
    string_schema = ", ".join(f"`{name}` string" for name in table.columns)
    raw_df = spark.read.options(**options).csv(
        get_dump_path(dump, table), string_schema, mode="FAILFAST"
    )
    decoded = {
        name: ewkb.from_ewkb(name, data_type)
        for name, data_type in get_spatial_columns(table).items()
    }
    column_exprs = (
        f"{_parse_column_expr(table, name)} AS `{name}`" for name in table.columns
    )
    with_vertices = raw_df.selectExpr("*", "struct(*) AS dumped").withColumns(decoded)
    return with_vertices.selectExpr(*column_exprs, "dumped")


def _parse_column_expr(table: Table, name: str) -> str:
    data_type = table.columns[name]
    if data_type not in (POINT_TYPE, LINE_TYPE):
        return f"CAST(`{name}` AS {data_type})"
    error_message_expr = f"concat('Unreadable {name} in row ', dumped.{table.key[0]}, ' of {table.name}.')"
    value_expr = (
        name if data_type == LINE_TYPE else f"if(isnan({name}[0].lon), NULL, {name}[0])"
    )
    return f"if({name} IS NULL AND dumped.{name} IS NOT NULL, raise_error({error_message_expr}), {value_expr})"
