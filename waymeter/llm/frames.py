"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waymeter.operators.ordered import OrderedScan

# Sources and shards are few but very large, so always split their running totals across tasks.
SPLIT_SCAN = OrderedScan(split=True)

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 2 MB, unless the session already sets a limit.

    Several copies of each batch are held off-heap, and Spark's default limit is 32 times larger.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 2 * 10**6)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(quoted_col(name).cast("string"), F.lit(""))


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and contains only finite elements.

    A null vector or element makes the ``array_contains`` checks null, which coalesces to false.
    """
    has_nan, has_inf, has_neg_inf = (
        F.array_contains(vector, float(name)) for name in ("nan", "inf", "-inf")
    )
    return F.coalesce(~(has_nan | has_inf | has_neg_inf), F.lit(False))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often it is used."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_col = f"_{uuid.uuid4().hex}"
    with_struct = df.withColumn(temp_col, struct_col)
    fields = {
        name: F.col(temp_col)[name]
        for name in with_struct.schema[temp_col].dataType.names
    }
    return with_struct.withColumns(fields).drop(temp_col)


def wrap_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest existing columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    new_cols = (value.alias(name) for name, value in columns.items())
    return df.select(F.struct("*").alias("row"), *new_cols)


def unwrap_row(df: DataFrame, *names: str) -> DataFrame:
    """Undo ``wrap_row`` and add the named columns."""
    temp_col = f"_{uuid.uuid4().hex}"
    unwrapped = df.select("row.*", F.struct(*names).alias(temp_col))
    return expand_struct(unwrapped, F.col(temp_col)).drop(temp_col)


def deduplicate_by_id(df: DataFrame, id_column: str, content_column: str) -> DataFrame:
    """Keep the row with the greatest ``content_column`` value for each id.

    All rows with a null id are kept. If there are no duplicates, only the ids are shuffled.
    """
    ids = df.select(quoted_col(id_column).alias("id")).dropna()
    if ids.groupBy("id").count().filter("count > 1").count() == 0:
        return df
    keyed = wrap_row(df, id=quoted_col(id_column), content=quoted_col(content_column))
    sort_key = F.struct("content", F.md5(F.to_json("row")))
    deduplicated = (
        keyed.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.max_by("row", sort_key).alias("row"))
    )
    return deduplicated.select("row.*").union(
        keyed.filter("id IS NULL").select("row.*")
    )
