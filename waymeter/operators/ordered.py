"""Running aggregates and ranks that stay parallel under heavy data skew."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymeter.execution import checkpoint, materialize_lookup
from waymeter.functions.sql import PRECEDING_ROWS_FRAME, aliased_exprs
from waymeter.settings import GROUP_ROWS

_SLICES_PER_CORE = 4

# How each supported aggregate combines two partial results, either of which may be null.
_MERGE_TEMPLATES = {
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
    "sum": "coalesce({0} + {1}, {0}, {1})",
}


@dataclass(frozen=True)
class OrderedScan:
    """Computes running aggregates over the preceding rows of each group.

    Without ``split``, this is a plain window that sorts each group in a single task. With it, rows
    are evenly range-partitioned and each partition is scanned independently. Groups that span
    partitions then merge in the totals from their preceding partitions.
    """

    split: bool

    @classmethod
    def suited_to(cls, df: DataFrame, keys: list[str]) -> "OrderedScan":
        """Choose a scan strategy for groups no larger than those of ``df`` grouped by ``keys``."""
        group_sizes = df.groupBy(*keys).count()
        return cls(
            not group_sizes.filter(
                f"count > {GROUP_ROWS.read(df.sparkSession)}"
            ).isEmpty()
        )

    def with_earlier(
        self,
        df: DataFrame,
        keys: list[str],
        order_by: list[str],
        descending: bool = False,
        **aggregates: tuple[str, str],
    ) -> DataFrame:
        """Add an aggregate over the preceding rows for each ``name=(function, expression)``.

        Supports ``min``, ``max`` and ``sum``. The result is null for the first row of a group.
        Nulls in ``order_by`` sort as the smallest value.
        """
        if not self.split:
            return _with_running_aggregates(
                df, keys or ["0"], order_by, descending, aggregates
            )

        direction = F.desc if descending else F.asc
        num_partitions = (
            _SLICES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
        )
        partitioned = checkpoint(
            df.repartitionByRange(
                num_partitions, *keys, *map(direction, order_by)
            ).selectExpr(
                "*",
                f"struct({', '.join(keys) or 0}) AS _group",
                "spark_partition_id() AS _slice",
            )
        )
        partition_totals = partitioned.groupBy("_group", "_slice").agg(
            *aliased_exprs(
                **{name: f"{func}({expr})" for name, (func, expr) in aggregates.items()}
            )
        )
        prefix_aggs = {
            f"_{name}": (func, name) for name, (func, _) in aggregates.items()
        }
        prefix_totals = _with_running_aggregates(
            partition_totals, ["_group"], ["_slice"], False, prefix_aggs
        ).drop(*aggregates)
        local_scan = _with_running_aggregates(
            partitioned, ["_group", "_slice"], order_by, descending, aggregates
        )
        return local_scan.join(
            materialize_lookup(
                prefix_totals.dropna(how="all", subset=list(prefix_aggs))
            ),
            ["_group", "_slice"],
            "left",
        ).selectExpr(
            *df.columns,
            *(
                f"{_MERGE_TEMPLATES[func].format(prefix_col, name)} AS {name}"
                for prefix_col, (func, name) in prefix_aggs.items()
            ),
        )

    def with_row_number(
        self, df: DataFrame, keys: list[str], order_by: list[str], output_col: str
    ) -> DataFrame:
        """Add a 1-based row number within each group."""
        counted = self.with_earlier(df, keys, order_by, rows_before=("sum", "1L"))
        return counted.selectExpr(
            "* EXCEPT (rows_before)", f"coalesce(rows_before, 0) + 1 AS {output_col}"
        )


def _with_running_aggregates(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    descending: bool,
    aggregates: dict[str, tuple[str, str]],
) -> DataFrame:
    order_clause = ", ".join(
        f"{name} {'DESC' if descending else 'ASC'}" for name in order_by
    )
    window = (
        f"PARTITION BY {', '.join(keys)} ORDER BY {order_clause} {PRECEDING_ROWS_FRAME}"
    )
    columns = (
        f"{func}({expr}) OVER ({window}) AS {name}"
        for name, (func, expr) in aggregates.items()
    )
    return df.selectExpr("*", *columns)


def with_place(
    df: DataFrame, keys: list[str], score_col: str, descending: bool = False
) -> DataFrame:
    """Add ``place``, each row's rank within its group by ``score_col``, as in SQL ``RANK``.

    Rows with a null score get a null rank. Ranks are computed from the count per distinct score.
    """
    score_counts = checkpoint(
        df.filter(f"{score_col} IS NOT NULL").groupBy(*keys, score_col).count()
    )
    scan = OrderedScan.suited_to(score_counts, keys)
    running_counts = scan.with_earlier(
        score_counts, keys, [score_col], descending, ahead=("sum", "count")
    )
    ranks = running_counts.selectExpr(
        *keys, score_col, "coalesce(ahead, 0) + 1 AS place"
    )
    return df.join(ranks, [*keys, score_col], "left")
