"""Language identification using unigram models over a fixed public subword vocabulary.

Each language has its own probability for every piece (subword token), learned by expectation
maximisation (Kudo, 2018). The forward algorithm marginalises over all segmentations rather than
choosing one. Texts are lower-cased and split into words, each prefixed with a space; digits and
ASCII punctuation act only as separators.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymeter.execution import scratch_table
from waymeter.functions.sql import aliased_exprs
from waymeter.llm.arrays import (
    to_list_array,
    iter_text_slices,
    sizes_to_offsets,
    pack_bytes,
    slices_by_size,
    unpack_bytes,
)
from waymeter.llm.frames import (
    limit_arrow_batch_size,
    quoted_col,
    read_table,
    text_or_empty,
    expand_struct,
)
from waymeter.llm.lattice import Lattice, PieceTrie
from waymeter.llm.vocabularies import read_ranks

UNDETERMINED = "und"

# Probability mass spread uniformly, so that no piece has zero probability in any language.
_SMOOTHING = 1e-3

# Prior odds that a text is in none of the model's languages.
_UNKNOWN_PRIOR = 0.01

_SLICE_BYTES = 2 * 2**20
_LATTICE_BYTES = 2**18
_SEPARATORS_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalpha() else 32 for b in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``probabilities`` has shape (languages, pieces)."""

    trie: PieceTrie
    languages: list[str]
    priors: np.ndarray
    probabilities: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        offsets = sizes_to_offsets([len(self.trie)] * len(self.languages))
        table = {
            "language": pa.array(self.languages, pa.string()),
            "prior": self.priors,
            "probabilities": to_list_array(self.probabilities.ravel(), offsets),
        }
        spark.createDataFrame(pa.table(table)).write.parquet(path)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, ranks: str | None = None
    ) -> "LanguageModel":
        """Load a saved model. ``ranks`` must name the vocabulary that it was fitted with."""
        trie = _build_trie(ranks)
        table = spark.read.parquet(path).toArrow().sort_by("language")
        values = pc.list_flatten(table["probabilities"]).to_numpy()
        probabilities = values.reshape(len(table), len(trie))
        return cls(
            trie,
            table["language"].to_pylist(),
            table["prior"].to_numpy(),
            probabilities,
        )


def fit_language_model(
    labelled_df: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    ranks: str | None = None,
    texts_per_language: int = 2000,
    iterations: int = 4,
) -> LanguageModel:
    """Fit piece probabilities for every label, using the vocabulary in the rank file ``ranks``.

    Each language is fitted on at most ``texts_per_language`` distinct, untruncated texts, sampled
    by hash; its prior is computed from all rows. Rows with a null label or no letters are ignored,
    and if no rows remain the model has no languages. The model is shipped to every task and takes
    four bytes per (label, piece) pair.
    """
    limit_arrow_batch_size(labelled_df.sparkSession)
    trie = _build_trie(ranks)
    examples = labelled_df.select(
        quoted_col(label_column).cast("string").alias("label"),
        text_or_empty(text_column).alias("text"),
    ).filter(r"label IS NOT NULL AND text RLIKE '\\p{L}'")
    count_exprs = aliased_exprs(
        rows="count(*)", texts="approx_count_distinct(xxhash64(text))"
    )
    label_stats = examples.groupBy("label").agg(*count_exprs).toArrow().sort_by("label")
    labels, row_counts, distinct_counts = label_stats.to_pydict().values()

    probabilities = np.full((len(labels), len(trie)), 1 / len(trie), np.float32)
    if labels:
        sample = _sample_per_language(
            examples, dict(zip(labels, distinct_counts)), texts_per_language
        )
        counts = sample.mapInArrow(
            _count_words, "language int, word binary, count bigint"
        )
        word_counts = scratch_table(
            counts.groupBy("language", "word").agg(*aliased_exprs(count="sum(count)"))
        )
        for _ in range(iterations):
            probabilities = _run_em_step(trie, probabilities, word_counts)
    return LanguageModel(
        trie, labels, np.divide(row_counts, sum(row_counts)), probabilities
    )


def identify_languages(
    df: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add each text's most likely language as ``lang_pred`` and its posterior as ``score``.

    The posterior includes an unknown-language class with uniform piece probabilities, so unseen
    languages and gibberish score near 0.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties go to the first language by name. Long texts and words are not
    truncated, duplicate rows are kept, and empty input gives empty output.
    """
    trie = model.trie
    num_languages = len(model.priors)
    labels = pa.array([*model.languages, UNDETERMINED])
    priors = np.r_[model.priors, _UNKNOWN_PRIOR]
    probabilities = np.vstack(
        [model.probabilities, np.full(len(trie), 1 / len(trie), np.float32)]
    )

    @F.arrow_udf("lang_pred string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches, _SLICE_BYTES):
            label_ids = np.full(len(texts), num_languages)
            scores = np.zeros(len(texts))
            if num_languages:
                has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                    zero_copy_only=False
                )
                log_joint = log_likelihoods(trie, probabilities, texts)[
                    has_letters
                ] + np.log(priors)
                odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
                label_ids[has_letters] = log_joint[:, :num_languages].argmax(axis=1)
                scores[has_letters] = odds[:, :num_languages].max(axis=1) / odds.sum(
                    axis=1
                )
            yield pa.StructArray.from_arrays(
                [labels.take(label_ids), scores], ["lang_pred", "score"]
            )

    limit_arrow_batch_size(df.sparkSession)
    return expand_struct(df, identify(text_or_empty(text_column)))


def log_likelihoods(
    trie: PieceTrie, probabilities: np.ndarray, texts: pa.Array
) -> np.ndarray:
    """Return a log-likelihood matrix with one row per text and one column per language."""
    words, word_ids, text_ids = _extract_words(texts)
    totals = np.zeros((len(texts), len(probabilities)))
    for chunk in slices_by_size(words, _LATTICE_BYTES):
        lattice = Lattice(trie, words[chunk])
        in_chunk = np.flatnonzero((word_ids >= chunk.start) & (word_ids < chunk.stop))
        chunk_word_ids = word_ids[in_chunk].astype(np.int64) - chunk.start
        chunk_text_ids = text_ids[in_chunk]
        for language, piece_probs in enumerate(probabilities):
            scores = lattice.log_likelihoods(trie, piece_probs)
            totals[:, language] += np.bincount(
                chunk_text_ids, scores[chunk_word_ids], len(texts)
            )
    return totals


def predicted_languages(
    spark: SparkSession, source: str, ranks: str | None = None
) -> DataFrame:
    """Predict the language of every document, holding a third of them out of training."""
    documents = read_table(spark, source, "documents").selectExpr(
        "doc_id", "text", "lang", "crc32(string(doc_id)) % 3 <=> 1 AS held_out"
    )
    model = fit_language_model(documents.filter("NOT held_out"), ranks=ranks)
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def _build_trie(ranks: str | None) -> PieceTrie:
    return PieceTrie(sorted(read_ranks(ranks)))


def _extract_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, plus the word index and text index of each occurrence."""
    data, offsets = unpack_bytes(pc.utf8_lower(texts))
    normalized = np.frombuffer(data.tobytes().translate(_SEPARATORS_TO_SPACE), np.uint8)
    word_lists = pc.ascii_split_whitespace(
        pack_bytes(normalized, offsets).view(pa.large_string())
    )
    encoded = word_lists.flatten().dictionary_encode()
    raw_words = encoded.dictionary.cast(pa.string())
    words = pc.if_else(
        pc.equal(raw_words, ""),
        raw_words,
        pc.binary_join_element_wise("", raw_words, " "),
    )
    text_ids = pc.list_parent_indices(word_lists).to_numpy()
    return words.cast(pa.binary()), encoded.indices.to_numpy(), text_ids


def _sample_per_language(
    examples: DataFrame, distinct_counts: dict[str, int], most: int
) -> DataFrame:
    """Sample up to ``most`` distinct texts per language, taking those with the lowest hashes.

    The scan pre-filters to about twice that many, so no task sorts all of a language's texts.
    """
    fractions = F.lit(
        [2.0 * (most + 10) / max(count, 1) for count in distinct_counts.values()]
    )
    hashed = examples.select(
        (F.array_position(F.lit(list(distinct_counts)), F.col("label")) - 1).cast(
            "int"
        ),
        F.shiftrightunsigned(F.xxhash64("text"), 11) / 2**53,
        "text",
    ).toDF("language", "draw", "text")
    candidates = hashed.filter(F.col("draw") < fractions[F.col("language")]).distinct()
    rank_expr = "row_number() OVER (PARTITION BY language ORDER BY draw, text) AS place"
    return (
        candidates.selectExpr("language", "text", rank_expr)
        .filter(f"place <= {most}")
        .drop("place")
    )


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for language in pc.unique(batch["language"]):
            yield language.as_py(), batch.filter(pc.equal(batch["language"], language))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_by_language(batches):
        for chunk in slices_by_size(batch["text"], _SLICE_BYTES):
            words, word_ids, _ = _extract_words(batch["text"][chunk])
            languages = np.full(len(words), language, np.int32)
            counts = np.bincount(word_ids)
            yield pa.record_batch(
                {"language": languages, "word": words, "count": counts}
            )


def _run_em_step(
    trie: PieceTrie, probabilities: np.ndarray, word_counts: DataFrame
) -> np.ndarray:
    """Run one expectation maximisation step for all languages."""

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(probabilities.shape)
        for language, batch in _split_by_language(batches):
            for chunk in slices_by_size(batch["word"], _LATTICE_BYTES):
                piece_counts[language] += Lattice(
                    trie, batch["word"][chunk]
                ).expected_counts(
                    trie, probabilities[language], batch["count"][chunk].to_numpy()
                )
        nonzero = np.flatnonzero(piece_counts)
        yield pa.record_batch({"entry": nonzero, "uses": piece_counts.ravel()[nonzero]})

    partial_counts = word_counts.mapInArrow(run_e_step, "entry bigint, uses double")
    totals = (
        partial_counts.groupBy("entry").agg(*aliased_exprs(uses="sum(uses)")).toArrow()
    )
    piece_counts = np.zeros(probabilities.shape)
    piece_counts.flat[totals["entry"].to_numpy()] = totals["uses"].to_numpy()
    frequencies = piece_counts / np.maximum(piece_counts.sum(axis=1, keepdims=True), 1)
    return ((1 - _SMOOTHING) * frequencies + _SMOOTHING / len(trie)).astype(np.float32)
