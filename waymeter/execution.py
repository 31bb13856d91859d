"""Where plans are cut, what is broadcast and how wide work is spread."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import cached_property, reduce, wraps
from threading import Lock
from typing import Any, TypeVar
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from waymeter.functions.sql import aliased_exprs
from waymeter.settings import BROADCAST_BYTES, GROUP_ROWS, LOOKUP_BYTES
from waymeter.sources import files

T = TypeVar("T")

_FILE_SAMPLE_SIZE = 64
_ROW_BYTES = 32
_MIN_TASK_BYTES = 128 * 2**10
_SCAN_TASK_BYTES = 128 * 2**20
_GROUPING_TASK_BYTES = 8 * 2**20

# The most ids that count as a batch, and are named to a scan.
_MAX_IN_FILTER_IDS = 10_000

# Up to the length in this setting, Parquet tests every member of a list against the dictionary and
# the pages of every row group. A longer list is tested once per row group, as a set.
_IDS_PER_IN_LIST = 200
_IN_FILTER_THRESHOLD_KEY = "spark.sql.parquet.pushdown.inFilterThreshold"


@dataclass(frozen=True)
class Counted:
    """Rows that are cheap to read again, and their number or an upper bound on it."""

    rows: DataFrame
    count: int

    def tasks(self, least: int, most: int) -> int:
        """A number of tasks that gives each at ``most`` so many rows, and ideally ``least``."""
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        return max(2, min(cores, self.count // least), self.count // most + 1)

    def is_within(self, limit: int) -> bool:
        return self.count <= min(limit, GROUP_ROWS.read(self.rows.sparkSession))

    def gathered(self, rows: DataFrame, limit: int) -> DataFrame:
        """``rows``, which stem from these alone, in one task if these are no more than ``limit``.

        That spares the shuffles of all later aggregates.
        """
        return rows.coalesce(1) if self.is_within(limit) else rows

    def dealt(self, rows: DataFrame, least: int, most: int, key: str) -> DataFrame:
        """Such ``rows`` gathered, or else spread by ``key``."""
        if self.is_within(least):
            return rows.coalesce(1)
        return rows.repartition(self.tasks(least, most), key)


@dataclass(frozen=True)
class Measured(Counted):
    """Rows that are stored in the shared folder, with their number and their size in memory.

    ``id_range`` is the least and the greatest value of the first column, if that is a bigint.
    """

    size_bytes: int
    id_range: tuple[int | None, int | None]

    @property
    def fits_broadcast(self) -> bool:
        return self.size_bytes <= BROADCAST_BYTES.read(self.rows.sparkSession)

    @property
    def lookup(self) -> DataFrame:
        """The rows as the smaller side of a join: broadcast if they fit, else shuffled.

        The shuffled form is a sort-merge join, whose hot keys adaptive execution splits.
        """
        return self.hinted(self.rows)

    def hinted(self, part: DataFrame) -> DataFrame:
        """Like ``lookup``, for a table that is no larger than these rows."""
        return part.hint("broadcast" if self.fits_broadcast else "merge")

    def join_to(
        self, rows: DataFrame, key: str, spread_by: str, how: str = "inner"
    ) -> DataFrame:
        """Join these rows to others of which any share may have the same ``key``.

        Unless these fit a broadcast, the rows of a key are dealt over tasks by the expression
        ``spread_by``, and its match is copied to just the tasks that got some of them.
        """
        if self.fits_broadcast:
            return rows.join(self.lookup, key, how)
        salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salted = rows.selectExpr("*", f"pmod(xxhash64({spread_by}), {salts}) AS _salt")
        copies = salted.select(key, "_salt").distinct().join(self.lookup, key)
        return salted.join(copies.hint("merge"), [key, "_salt"], how).drop("_salt")

    def called(self, *names: str) -> "Measured":
        """The same rows with other column names."""
        return replace(self, rows=self.rows.toDF(*names))

    def numbers(self, *names: str) -> "Measured":
        """Just some numeric columns, whose size follows from the count."""
        size = self.count * (_ROW_BYTES + 8 * len(names))
        return Measured(self.rows.select(*names), self.count, size, (None, None))

    def select_from(self, table: DataFrame, how: str = "semi") -> DataFrame:
        """Join a large table with these rows by their first column, an id.

        A batch names its ids to the scan, which then reads only the pages, row groups or index
        entries that can hold them. If that would be most of them, the scan learns just the range.
        """
        key = self.rows.columns[0]
        wanted = (
            self._is_named
            if self._are_few_for(table)
            else table[key].between(*self.id_range)
        )
        return table.filter(wanted).join(self.lookup, key, how)

    def _are_few_for(self, table: DataFrame) -> bool:
        if not 0 < self.count <= _MAX_IN_FILTER_IDS:
            return False
        if size := _estimate_scan_bytes(table):
            return self.count * LOOKUP_BYTES.read(table.sparkSession) < size
        return not table.isEmpty()

    @cached_property
    def _is_named(self) -> str:
        """A single list, so that the tests on a row group do not multiply with the ids."""
        spark = self.rows.sparkSession
        key = self.rows.columns[0]
        if spark.conf.get(_IN_FILTER_THRESHOLD_KEY, None) is None:
            spark.conf.set(_IN_FILTER_THRESHOLD_KEY, _IDS_PER_IN_LIST)
        ids = sorted(each for (each,) in self.rows.select(key).dropna().collect())
        return f"{key} IN ({', '.join(f'{each}L' for each in ids)})" if ids else "false"

    def without(self, table: DataFrame) -> DataFrame:
        """The rows that a large table lacks. Only its part with the same ids is shuffled."""
        return self.rows.join(self.select_from(table), self.rows.columns, "anti")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute rows once into the shared folder, where they outlive any executor."""
    files.get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint``, for loops.

    A checkpoint inherits its plan's size estimate, which every join of every iteration
    multiplies. A written table starts again from its true size.
    """
    spark = rows.sparkSession
    path = files.resolve_output_dir(spark, None)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def measured(
    rows: DataFrame, store: Callable[[DataFrame], DataFrame] = checkpoint
) -> Measured:
    """Store rows, counting and sizing them on the way."""
    first, kind = rows.dtypes[0]
    key = f"`{first}`" if kind == "bigint" else "bigint(NULL)"
    totals = aliased_exprs(count="count(*)", size=estimated_bytes_expr(rows.schema))
    observation = Observation()
    stored = store(
        rows.observe(
            observation, *totals, *aliased_exprs(low=f"min({key})", high=f"max({key})")
        )
    )
    seen = observation.get
    return Measured(
        stored, seen["count"], seen["size"] or 0, (seen["low"], seen["high"])
    )


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Store rows and return them as ``Measured.lookup``."""
    return measured(rows).lookup


def with_group_aggregates(
    rows: DataFrame, keys: list[str], **aggregates: str
) -> DataFrame:
    """Add aggregates of each row's group. Unlike a window, this does not gather the group."""
    return rows.join(
        materialize_lookup(rows.groupBy(*keys).agg(*aliased_exprs(**aggregates))), keys
    )


def estimated_bytes_expr(fields: Iterable[StructField]) -> str:
    """An aggregate: the memory that some columns of all rows would take as a lookup table."""
    values = (_bytes(f"`{field.name}`", field.dataType) for field in fields)
    return f"sum({' + '.join([f'{_ROW_BYTES}L', *values])})"


def _bytes(value: str, kind: DataType) -> str:
    """An upper bound on the memory that a value takes in a Spark row."""
    if isinstance(kind, StringType):
        return f"(16L + coalesce(octet_length({value}), 0))"
    if isinstance(kind, StructType):
        fields = (_bytes(f"{value}.`{field.name}`", field.dataType) for field in kind)
        return f"(16L + {' + '.join(fields)})"
    if isinstance(kind, ArrayType):
        element = _bytes("element", kind.elementType)
        if "element" in element:
            return f"coalesce(aggregate({value}, 24L, (n, element) -> n + 1 + {element}), 8L)"
        return f"(24L + coalesce(array_size({value}), 0) * (1 + {element}))"
    return "8L"


def repartition_small_scan(
    rows: DataFrame, key: str, always: bool = False
) -> DataFrame:
    """Give all cores a share of a scan that is too small to be split among them.

    Meant for the input of costly per-row work. Large inputs are left where they are, unless
    the work needs them partitioned by ``key`` in any case, which ``always`` says. Such work sorts
    and groups many times its input, so a task gets a bounded share however large that is.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size = _estimate_scan_bytes(rows)
    if always and size > cores * _GROUPING_TASK_BYTES:
        return rows.repartition(
            cores * math.ceil(size / cores / _GROUPING_TASK_BYTES), key
        )
    is_small = 2 * _MIN_TASK_BYTES <= size < cores * _SCAN_TASK_BYTES
    if is_small and len(rows.inputFiles()) <= _FILE_SAMPLE_SIZE:
        return rows.repartition(min(cores, size // _MIN_TASK_BYTES), key)
    return rows.repartition(key) if always else rows


def _estimate_scan_bytes(rows: DataFrame) -> int:
    """The size of the files behind some rows, if any; estimated from a few if they are many."""
    paths = [] if rows.isStreaming else sorted(rows.inputFiles())
    probed = paths[:: max(1, math.ceil(len(paths) / _FILE_SAMPLE_SIZE))]
    size = sum(
        files.get_size_in_bytes(rows.sparkSession, unquote(path)) for path in probed
    )
    return size * len(paths) // max(1, len(probed))


def with_pushdown_barrier(rows: DataFrame, name: str, expression: str) -> DataFrame:
    """Add a column that later filters must not recompute.

    Catalyst pushes a filter below a projection by copying the projected expressions into it.
    A column that comes out of a generator stops that.
    """
    return rows.selectExpr("*", f"explode(array({expression})) AS {name}")


def union_all(*tables: DataFrame) -> DataFrame:
    """Stack tables by column name. A column that a table lacks is null in its rows."""
    return reduce(
        lambda one, other: one.unionByName(other, allowMissingColumns=True), tables
    )


def computed_once(method: Callable[[Any], T]) -> "cached_property[T]":
    """A ``cached_property`` that concurrent actions can share: one computes it, the others wait."""
    name = method.__name__

    @wraps(method)
    def locked(owner: Any) -> T:
        with owner.__dict__.setdefault(f"_{name}_lock", Lock()):
            if name not in owner.__dict__:
                owner.__dict__[name] = method(owner)
            return owner.__dict__[name]

    return cached_property(locked)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Submit independent Spark actions side by side, and return their results in order."""
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
