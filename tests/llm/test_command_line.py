"""Test the corpus jobs through the command-line interface."""

import pyarrow.parquet as pq

from tests.checks import rows_of
from waymeter.llm.__main__ import PARSER


def run(spark, job, data_dir):
    args = PARSER.parse_args([job, str(data_dir / "sf0.001")])
    return rows_of(args.job(spark, args.source))


def test_creates_one_example_per_assistant_turn(spark, data_dir):
    turns = pq.read_table(data_dir / "sf0.001/conversations.parquet").to_pylist()
    examples = run(spark, "conversation_examples", data_dir)
    loss_spans = sorted(
        row["text"][row["loss_start"] : row["loss_end"]] for row in examples
    )
    assert loss_spans == sorted(
        row["text"] for row in turns if row["role"] == "assistant"
    )


def test_duplicate_texts_share_fingerprint_group(spark, data_dir):
    docs = pq.read_table(data_dir / "sf0.001/documents.parquet").to_pydict()
    groups = {
        row["doc_id"]: row["class_id"]
        for row in run(spark, "fingerprint_groups", data_dir)
    }
    assert len({*zip(docs["text"], map(groups.get, docs["doc_id"]))}) == len(
        {*docs["text"]}
    )
    assert (
        len(groups) == len(docs["text"]) > len({*groups.values()}) > 0.9 * len(groups)
    )
