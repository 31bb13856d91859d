"""Mix sources to target weights with a low-discrepancy schedule, using only Spark SQL.

Each source is a stream of documents, reshuffled every epoch and split into fixed-size blocks.
Points of the van der Corput sequence are mapped through the cumulative source weights to assign a
source to each slot of the mix, and a source's n-th slot gets its n-th block. As a result, every
contiguous range of the mix matches the target proportions to within a few blocks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waymeter.execution import checkpoint, measured
from waymeter.functions.sql import double, aliased_exprs
from waymeter.llm.frames import (
    SPLIT_SCAN,
    quoted_col,
    wrap_row,
    read_table,
    text_or_empty,
)
from waymeter.operators.ordered import OrderedScan

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix.

    ``documents`` has one row per input row: ``id``, ``source``, ``size``, the source's
    ``source_size`` and ``target``, the number of tokens ``taken`` (including repeats), and the
    ``first_slot`` and ``last_slot`` containing those tokens (null if none were sampled).

    ``pieces`` defines the mix when sorted by ``slot`` and ``slot_offset``. Each row is a span of
    ``token_count`` tokens starting at ``token_start`` in document ``id``, for a given ``epoch``.
    """

    documents: DataFrame
    pieces: DataFrame


def word_count(text: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(text_or_empty(text), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "bigint"
    )


def mix_sources(
    documents: DataFrame,
    size: Column,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 1,
    block_tokens: int = 2048,
    seed: int = 0,
    id_column: str = "doc_id",
    source: str = "source",
) -> MixPlan:
    """Plan a mix of ``budget`` times the total token count, with ``size`` tokens per document.

    ``weights`` is either a mapping from source to weight (0 if missing) or a sequence that is
    cycled over the sources in code point order. Each source is capped at ``max_epochs`` epochs,
    and any shortfall is redistributed to the others by weight. Each source contributes exactly its
    rounded target, so its last block may be partial and end mid-document.

    Null is a separate source and sorts last. Null or negative sizes are treated as 0, and those
    rows are never sampled. Long documents span multiple blocks. Every row counts as a document,
    even if its id is null or duplicated. Empty input produces an empty mix, and other columns are
    not read. The plan is deterministic for the same rows and seed.
    """
    if budget < 0 or max_epochs < 1 or block_tokens < 1:
        raise ValueError(
            "budget must not be negative; max_epochs and block_tokens start at 1."
        )
    doc_sizes = checkpoint(
        documents.select(
            F.monotonically_increasing_id().alias("row_no"),
            quoted_col(id_column).alias("id"),
            F.struct(quoted_col(source).cast("string").alias("source")).alias("origin"),
            F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
        )
    )
    totals = checkpoint(
        doc_sizes.groupBy("origin").agg(*aliased_exprs(source_size="sum(size)"))
    )
    scan = OrderedScan.suited_to(totals, [])
    targets = _with_token_targets(
        _with_weights(totals, weights, scan), budget, max_epochs, scan
    )
    quotas = targets.selectExpr(
        "*",
        "bigint(round(target)) AS quota",
        f"(quota + {block_tokens - 1}) DIV {block_tokens} AS blocks",
    )
    sources = measured(
        scan.with_earlier(quotas, [], ["source_no"], earlier=("sum", "blocks"))
    )

    docs_with_quotas = sources.join_to(doc_sizes, "origin", "row_no")
    pieces = _split_into_blocks(docs_with_quotas, block_tokens, seed).join(
        _schedule_blocks(sources.rows), ["source_no", "block"]
    )
    usage_aggs = {
        "taken": "sum(token_count)",
        "first_slot": "min(slot)",
        "last_slot": "max(slot)",
    }
    doc_usage = docs_with_quotas.join(
        pieces.groupBy("row_no").agg(*aliased_exprs(**usage_aggs)), "row_no", "left"
    )
    return MixPlan(
        doc_usage.fillna(0, ["taken"]).select(
            "id", "origin.source", "size", "source_size", "target", *usage_aggs
        ),
        pieces.select(
            "slot",
            "slot_offset",
            "origin.source",
            "id",
            "epoch",
            "token_start",
            "token_count",
        ),
    )


def materialize_mix(
    documents: DataFrame,
    mix: MixPlan,
    id_column: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Return full documents in slot order, repeated once for each time they are sampled.

    Each copy is ordered by its first token, and the output is range-partitioned by slot. The last
    document of each source is included in full even if the mix uses only part of it. Rows with the
    same id and source are adjacent, and all are repeated as often as the most sampled one.
    """
    copies = mix.pieces.filter("token_start = 0").groupBy(
        *aliased_exprs(key="struct(id, source)"), "epoch"
    )
    positions = measured(
        copies.agg(*aliased_exprs(place="min(struct(slot, slot_offset))")).drop("epoch")
    )
    join_key = F.struct(
        quoted_col(id_column).alias("id"),
        quoted_col(source).cast("string").alias("source"),
    )
    sampled_docs = positions.join_to(wrap_row(documents, key=join_key), "key", "key")
    return sampled_docs.orderBy("place.slot", "place.slot_offset").select("row.*")


def plan_default_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the total word count, cycling weights 3, 1, 2, in at most two epochs."""
    return mix_sources(documents, word_count(), (3, 1, 2), budget=1.5, max_epochs=2)


def mixed_word_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's sampled word count and slot range in the default mix."""
    mix = plan_default_mix(read_table(spark, source, "documents"))
    count_cols = "size", "source_size", "target", "taken"
    return mix.documents.selectExpr(
        "id AS doc_id", *count_cols, "source", "first_slot", "last_slot"
    )


def _with_weights(totals: DataFrame, weights: Weights, scan: OrderedScan) -> DataFrame:
    is_mapping = isinstance(weights, Mapping)
    values = [float(value) for value in (weights.values() if is_mapping else weights)]
    if not values or not all(0 <= value < float("inf") for value in values):
        raise ValueError(
            "Give at least one weight, and none that is negative or not finite."
        )
    sortable = totals.selectExpr("*", "origin.source IS NULL AS unnamed")
    numbered = scan.with_row_number(sortable, [], ["unnamed", "origin"], "source_no")
    if is_mapping:
        source_keys = (
            F.struct(F.lit(name).cast("string").alias("source")) for name in weights
        )
        index = F.array_position(F.array(*source_keys), F.col("origin")) - 1
    else:
        index = (F.col("source_no") - 1) % len(values)
    return numbered.withColumn(
        "weight", F.nvl(F.get(F.lit(values), index.cast("int")), F.lit(0))
    )


def _with_token_targets(
    sources: DataFrame, budget: float, max_epochs: int, scan: OrderedScan
) -> DataFrame:
    """Allocate the token budget by weight, capping each source at its capacity (water-filling).

    Sources are exhausted in order of capacity per unit weight. Assuming that all sources before a
    given one are exhausted gives a lower bound on the tokens per unit weight for the rest. The
    largest of these bounds is exact.
    """
    capacities = checkpoint(
        sources.selectExpr("*", f"source_size * {max_epochs} AS most")
    )
    capacity_ratios = capacities.selectExpr("*", "try_divide(most, weight) AS lasts")
    running_totals = scan.with_earlier(
        capacity_ratios.filter("weight > 0"),
        [],
        ["lasts", "source_no"],
        descending=True,
        later_weight=("sum", "weight"),
        later_most=("sum", "most"),
    )
    total_tokens, total_capacity = capacities.selectExpr(
        "sum(source_size)", "sum(if(weight > 0, most, 0))"
    ).first()
    shortfall = double(budget * (total_tokens or 0) - (total_capacity or 0))
    lower_bound = (
        f"({shortfall} + most + nvl(later_most, 0)) / (weight + nvl(later_weight, 0))"
    )
    (tokens_per_weight,) = running_totals.selectExpr(
        f"nvl(max({lower_bound}), 0)"
    ).first()
    target_expr = f"least(double(most), weight * {double(tokens_per_weight)}) AS target"
    return capacities.selectExpr("origin", "source_no", "source_size", target_expr)


def _schedule_blocks(sources: DataFrame) -> DataFrame:
    """Assign a ``source_no`` and ``block`` to each zero-based ``slot``.

    The first 2**k van der Corput points, scaled by 2**k, are the integers in [0, 2**k) in
    bit-reversed order. Each source is assigned one point per block; unassigned points are skipped.
    """
    source_ranges = sources.filter("blocks > 0").selectExpr(
        "source_no", "nvl(earlier, 0) AS low", "low + blocks - 1 AS high"
    )
    num_slots, num_sources = source_ranges.selectExpr(
        "nvl(max(high) + 1, 0)", "count(*)"
    ).first()
    num_bits = max(num_slots - 1, 1).bit_length()
    bin_width = max(num_slots // max(num_sources, 1), 1)
    points = sources.sparkSession.range(2**num_bits).selectExpr(
        "id AS step",
        f"bigint(conv(reverse(lpad(bin(id), {num_bits}, '0')), 2, 10)) AS point",
        f"point DIV {bin_width} AS bin",
    )
    bins = source_ranges.selectExpr(
        f"explode(sequence(low DIV {bin_width}, high DIV {bin_width})) AS bin", "*"
    )
    matched = (
        measured(bins)
        .join_to(points, "bin", "step")
        .filter("point BETWEEN low AND high")
    )
    numbered = SPLIT_SCAN.with_row_number(
        matched.select("step", "source_no"), [], ["step"], "slot"
    )
    ranked = SPLIT_SCAN.with_row_number(numbered, ["source_no"], ["step"], "block")
    return ranked.selectExpr("slot - 1 AS slot", "source_no", "block - 1 AS block")


def _split_into_blocks(
    docs_with_quotas: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    """Split each source's token stream, up to its quota, into document spans by block number."""
    doc_epochs = docs_with_quotas.filter("size > 0 AND quota > 0").selectExpr(
        "row_no",
        "id",
        "origin",
        "size",
        "source_no",
        "quota",
        "explode(sequence(0, (quota - 1) DIV source_size)) AS epoch",
    )
    stream = SPLIT_SCAN.with_earlier(
        doc_epochs.selectExpr("*", f"xxhash64({seed}L, epoch, id) AS draw"),
        ["source_no"],
        ["epoch", "draw", "id", "size", "row_no"],
        earlier=("sum", "size"),
    )
    spans = stream.selectExpr(
        "*", "nvl(earlier, 0) AS low", "least(low + size, quota) AS high"
    )
    block_expr = f"explode(sequence(low DIV {block_tokens}, (high - 1) DIV {block_tokens})) AS block"
    return (
        spans.filter("low < high")
        .selectExpr("*", block_expr)
        .selectExpr(
            "*",
            f"greatest(low - block * {block_tokens}, 0) AS slot_offset",
            f"greatest(block * {block_tokens} - low, 0) AS token_start",
            f"least(high - block * {block_tokens}, {block_tokens}) - slot_offset AS token_count",
        )
    )
