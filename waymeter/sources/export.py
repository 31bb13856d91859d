"""Read the input directory, which has one ``<table>.parquet`` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from waymeter.schemas import Table


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a table or has a different type."""


def get_table_path(source: str, table: Table) -> str:
    return f"{source.rstrip('/')}/{table.name}.parquet"


def scan_table(spark: SparkSession, source: str, table: Table) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(table.ddl).parquet(get_table_path(source, table))


def create_empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Create an empty DataFrame with the table's schema that the optimizer can prune from plans."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in table.columns.items()
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def check_schema(spark: SparkSession, source: str, table: Table) -> None:
    """Raise if a declared column is missing or has the wrong type. Extra columns are allowed."""
    path = get_table_path(source, table)
    actual_types = dict(spark.read.parquet(path).dtypes)
    mismatches = [
        f"column {name} is {actual_types.get(name, 'missing')}, expected {dtype}"
        for name, dtype in table.columns.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaMismatchError(
            f"Table {table.name} at {path}: {'; '.join(mismatches)}."
        )
