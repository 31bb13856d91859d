"""Tests for the corpus pipeline, validating each stage's output against its input."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.checks import rows_of
from tests.llm.corpus import components, create_test_df, shingles, find_similar_pairs

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string, score string"


def test_pipeline_applies_every_stage(spark, data_dir, tmp_path):
    sample = pq.read_table(data_dir / "sf0.001/documents.parquet").to_pylist()
    input_rows = [
        (row["doc_id"], row["text"], row["lang"], row["source"]) for row in sample
    ]
    rejected = [
        (900, None, "en", "src1"),
        (901, "", "en", "src1"),
        (902, "1 + 2", "en", "src1"),
    ]
    rejected.append((904, "καλημέρα σας", None, "src1"))
    input_rows += [*rejected, input_rows[5], (903, "and the " * 100_000, None, None)]
    documents_df = create_test_df(spark, DOCUMENT_SCHEMA, input_rows)
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))

    encoded = rows_of(corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")))
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == documents_df.dtypes for df in stage_dfs[:-1])
    identified, deduplicated, mixed = map(rows_of, stage_dfs[:-1])

    assert {row["doc_id"] for row in identified} == {
        row[0] for row in {*input_rows} - {*rejected}
    }
    shingle_sets = {row["doc_id"]: shingles(row["text"]) for row in identified}
    canonical_ids = set(
        components(shingle_sets, find_similar_pairs(shingle_sets)).values()
    )
    assert (
        sorted(row["doc_id"] for row in deduplicated)
        == sorted(canonical_ids)
        != sorted(shingle_sets)
    )

    copy_counts = Counter(row["doc_id"] for row in mixed)
    assert copy_counts.keys() <= canonical_ids and max(copy_counts.values()) == 2
    word_counts = [
        sum(len(row["text"].split()) for row in rows) for rows in (deduplicated, mixed)
    ]
    assert word_counts[1] >= 1.5 * word_counts[0]
    assert Counter(row["doc_id"] for row in encoded) == copy_counts
    assert all(row["round_trip"] for row in encoded)
    assert all(len(row["token_ids"]) == 4 * row["n_tokens"] for row in encoded)


def test_empty_input(spark, tmp_path):
    create_test_df(spark, DOCUMENT_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert rows_of(corpus_pipeline.run(spark, str(tmp_path))) == []


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", [None, None, 3, 3, 4, 5]),
        ("near_duplicates", [None, None, 1, 2, 3, 4]),
        ("source_mix", [None] * 4 + [3] * 4 + [4] * 2 + [5] * 2),
        ("byte_bpe", [None, None, 1, 2, 3, 3, 4, 5]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, name, expected):
    # Synthetic test data.
    input_rows = [
        (1, None, "en", "a"),
        (2, "", None, "a"),
        *[(None, "the same words", "en", None)] * 2,
    ]
    input_rows += [
        *[(3, "the other words", "en", "a")] * 2,
        (4, "the long words " * 50_000, "en", "b"),
    ]
    documents_df = create_test_df(
        spark, DOCUMENT_SCHEMA, [*input_rows, (5, "The other words", None, "a")]
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, documents_df, "unused")
    rows = rows_of(result_df)
    assert Counter(row["doc_id"] for row in rows) == Counter(expected)
    if name == "byte_bpe":
        assert all(row["round_trip"] for row in rows)
        assert {row["doc_id"] for row in rows if not row["n_tokens"]} == {1, 2}
    else:
        assert result_df.dtypes == documents_df.dtypes
