"""PCA whitening: centre embeddings and scale each principal component to unit variance.

Tasks aggregate the mean and then the scatter matrix over all vectors. Only these aggregates, whose
size depends on the dimension alone, are collected to the driver, where ``eigen`` computes the
principal components.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymeter.execution import scratch_table
from waymeter.llm.arrays import to_list_array
from waymeter.llm.eigen import eigenpairs
from waymeter.llm.frames import (
    limit_arrow_batch_size,
    quoted_col,
    is_finite,
    read_table,
)

_PARTIAL_SUMS_PER_CORE = 4
_ENTRIES_PER_CHUNK = 2**13


@dataclass(frozen=True)
class Whitening:
    """A whitening transform fitted on ``count`` vectors with per-dimension totals ``sums``.

    Each row of ``components`` is a unit eigenvector of the population covariance matrix, and
    ``variances`` holds the eigenvalues in descending order. ``identity_error`` is the maximum
    absolute difference between the whitened training vectors' covariance and the identity matrix.
    """

    count: int
    sums: np.ndarray
    total_variance: float
    variances: np.ndarray
    components: np.ndarray
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (
            (vectors - self.sums / self.count)
            @ self.components.T
            / np.sqrt(self.variances)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        fields = {name: [np.ravel(value)] for name, value in vars(self).items()}
        spark.createDataFrame(pa.table(fields)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        (count,), sums, (total_variance,), variances, components, (identity_error,) = (
            spark.read.parquet(path).first()
        )
        components = np.reshape(components, (len(variances), len(sums)))
        return cls(
            count,
            np.array(sums),
            total_variance,
            np.array(variances),
            components,
            identity_error,
        )


def fit_whitening(
    df: DataFrame,
    vector_column: str = "embedding",
    components: int | None = None,
    deduplicate: bool = True,
) -> Whitening:
    """Fit a whitening transform on all vectors, keeping the top ``components`` (default: all).

    With ``deduplicate``, identical vectors count once, so duplicates cannot bias the components.
    Zero-variance directions are dropped: n vectors yield at most n - 1 components, and empty input
    yields none. For repeated eigenvalues, the choice of orthogonal eigenvectors is arbitrary.

    Vectors are skipped if they are null or empty, contain a null or non-finite value, or differ
    from the most common length (the longest on a tie). Other columns are not read.
    """
    if components is not None and components < 1:
        raise ValueError("Keep at least one component.")
    limit_arrow_batch_size(df.sparkSession)
    vectors = df.select(quoted_col(vector_column).alias("vector"))
    vectors = vectors.filter(is_finite(F.col("vector"))).filter("size(vector) > 0")
    if deduplicate:
        vectors = scratch_table(vectors.distinct())
    length_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    dimensions, count = length_counts.orderBy(
        F.desc("count"), F.desc("length")
    ).first() or (0, 0)
    if not count:
        return Whitening(0, np.zeros(0), 0.0, np.zeros(0), np.zeros((0, 0)))
    vectors = vectors.filter(F.size("vector") == dimensions)

    sums = _sum_over_batches(vectors, lambda matrix: matrix.sum(axis=0))
    scatter = _sum_over_batches(
        vectors, lambda matrix: _gram_matrix(matrix - sums / count)
    ).reshape(dimensions, -1)
    if not np.isfinite(scatter.trace()):
        raise OverflowError(
            "The squares of these vectors exceed the range of a double."
        )
    eigenvalues, eigenvectors = (array[:components] for array in eigenpairs(scatter))
    model = Whitening(
        count, sums, float(scatter.trace() / count), eigenvalues / count, eigenvectors
    )
    return replace(model, identity_error=_compute_identity_error(vectors, model))


def whiten(
    df: DataFrame, model: Whitening, vector_column: str = "embedding"
) -> DataFrame:
    """Add ``whitened``: each vector projected onto the components and scaled to unit variance.

    The result is null if the vector is null, contains a null or non-finite value, or does not match
    the model's dimension. Duplicate rows are preserved, empty input gives empty output, and no
    shuffle is needed.
    """

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        valid_mask = vectors.is_valid().to_numpy(zero_copy_only=False)
        if not valid_mask.any():
            return pa.nulls(len(vectors), pa.list_(pa.float64()))
        whitened = model.apply(_to_matrix(vectors.drop_null()))
        list_array = to_list_array(
            whitened.ravel(), whitened.shape[1] * np.arange(len(whitened) + 1)
        )
        return list_array.take(pa.array(np.cumsum(valid_mask) - 1, mask=~valid_mask))

    limit_arrow_batch_size(df.sparkSession)
    is_valid = is_finite(quoted_col(vector_column)) & (
        F.size(quoted_col(vector_column)) == len(model.sums)
    )
    return df.withColumn(
        "whitened", project(F.when(is_valid, quoted_col(vector_column)))
    )


def whitened_embeddings(
    spark: SparkSession, source: str, components: int | None = None
) -> DataFrame:
    """Fit a whitening transform on the embeddings table and apply it to every row."""
    embeddings = read_table(spark, source, "embeddings")
    return whiten(embeddings, fit_whitening(embeddings, components=components))


def _compute_identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Return the maximum absolute deviation of the whitened covariance from the identity matrix.

    Prepending a column of ones yields both the sums and the cross products in a single pass.
    """
    num_components = len(model.variances)
    gram = _sum_over_batches(
        vectors,
        lambda matrix: _gram_matrix(np.insert(model.apply(matrix), 0, 1, axis=1)),
    )
    moments = gram.reshape(num_components + 1, num_components + 1) / model.count
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return float(np.abs(covariance - np.eye(num_components)).max(initial=0))


def _sum_over_batches(
    vectors: DataFrame, batch_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``batch_fn`` to every batch and return the flattened sum of the results.

    Each task emits one partial sum, split into chunks so the reduction is spread across tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(
            batch_fn(_to_matrix(batch["vector"])).ravel() for batch in batches
        )
        if np.ndim(partial_sum):
            split_indices = range(
                _ENTRIES_PER_CHUNK, len(partial_sum), _ENTRIES_PER_CHUNK
            )
            yield _to_record_batch(
                dict(enumerate(np.split(partial_sum, split_indices)))
            )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk_sums = defaultdict(float)
        for batch in batches:
            for row in batch.to_pylist():
                chunk_sums[row["piece"]] += np.frombuffer(row["values"])
        yield _to_record_batch(chunk_sums)

    num_partitions = (
        _PARTIAL_SUMS_PER_CORE * vectors.sparkSession.sparkContext.defaultParallelism
    )
    partial_sums = vectors.coalesce(num_partitions).mapInArrow(
        sum_partition, "piece bigint, values binary"
    )
    totals = partial_sums.repartition("piece").mapInArrow(
        merge_partial_sums, partial_sums.schema
    )
    return np.frombuffer(
        b"".join(totals.toArrow().sort_by("piece")["values"].to_pylist())
    )


def _to_record_batch(chunks: dict[int, np.ndarray]) -> pa.RecordBatch:
    values = pa.array([chunk.tobytes() for chunk in chunks.values()], pa.binary())
    return pa.record_batch(
        {"piece": pa.array(list(chunks), pa.int64()), "values": values}
    )


def _gram_matrix(matrix: np.ndarray) -> np.ndarray:
    return matrix.T @ matrix


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    entries = vectors.flatten().to_numpy(zero_copy_only=False)
    return entries.astype(np.float64).reshape(
        len(vectors), len(entries) // len(vectors)
    )
