"""Test token ids against tiktoken, offsets against the tokenizer library, and exact round trips."""

import hashlib
import random
import struct

import pyarrow.parquet as pq
import pytest
import tiktoken

from tests.checks import assert_table, index_by_key, rows_of
from tests.llm.corpus import CONFLICTING_COLUMNS, TEXT_SCHEMA, create_test_df, words
from waymeter.llm import bpe
from waymeter.llm.vocabularies import read_ranks

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "it's  they'll\n\n 's\t'd   ",
    "<|endoftext|> is plain text",
    "日本語のテキスト 🧑‍🚀 𝔘𝔫𝔦 é \x00\x1f",
    "a  b   c\u0085 　　d  ",
    "same",
    "same",
]


@pytest.fixture(scope="module")
def expected_ids():
    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=read_ranks(None),
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_byte_mapping_is_reversible_and_printable():
    characters = bpe.to_characters(bytes(range(256)))
    assert characters.isprintable() and " " not in characters
    assert bpe.to_bytes(characters) == bytes(range(256))


def test_ids_offsets_and_round_trip(spark, expected_ids):
    rng = random.Random(1)
    parts = [*" \n\t\r  'sdé€1.中", "  ", "the", "'ll", "😀"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(2000)
    ]
    encoded_df = bpe.encode_texts(
        create_test_df(spark, TEXT_SCHEMA, enumerate(texts)), decoded=True
    )
    rows = index_by_key(encoded_df, "doc_id")
    assert len(rows) == len(texts)
    tokenizer = bpe.build_tokenizer(bpe.load_vocabulary())
    for doc_id, text in enumerate(texts):
        row = rows[doc_id]
        assert row["token_ids"] == expected_ids(text), repr(text)
        assert row["n_tokens"] == len(row["token_ids"])
        offsets = list(zip(row["token_starts"], row["token_ends"]))
        assert offsets == tokenizer.encode(text or "").offsets
        assert row["decoded_text"] == (text or "")
        assert all(row[name] == "extra" for name in CONFLICTING_COLUMNS)


def test_encodes_texts_exceeding_slice_and_cache_limits(
    spark, expected_ids, monkeypatch
):
    monkeypatch.setattr(bpe, "_SLICE_BYTES", 50_000)
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", 400_000)
    texts = [" ".join(words(seed, 30_000, 20_000)) for seed in range(4)] + [
        "ab" * 10_000
    ]
    df = create_test_df(spark, TEXT_SCHEMA, enumerate(texts)).coalesce(1)
    encoded_df = bpe.encode_texts(df, packed=True, offsets=False)
    for row in rows_of(bpe.decode_tokens(encoded_df)):
        ids = expected_ids(row["text"])
        assert row["token_ids"] == struct.pack(f"<{len(ids)}I", *ids)
        assert row["decoded_text"] == row["text"]


def test_decodes_split_characters_and_unknown_ids(spark, expected_ids):
    ids = expected_ids("𝔘")
    assert len(ids) > 1
    sequences = [ids, ids[:1], ids[1:], [], None, [None, -1, 10**9, *expected_ids("a")]]
    df = create_test_df(spark, "n int, token_ids array<int>", enumerate(sequences))
    decoded = index_by_key(bpe.decode_tokens(df), "n")
    assert decoded[0]["decoded_text"] == "𝔘"
    assert decoded[1]["decoded_bytes"] + decoded[2]["decoded_bytes"] == "𝔘".encode()
    assert set(decoded[1]["decoded_text"] + decoded[2]["decoded_text"]) == {"�"}
    assert [decoded[n]["decoded_text"] for n in (3, 4, 5)] == ["", "", "�" * 3 + "a"]


def test_handles_empty_input_and_overwrites_existing_columns(spark):
    empty_df = create_test_df(spark, f"{TEXT_SCHEMA}, n_tokens string", [])
    decoded_df = bpe.decode_tokens(bpe.encode_texts(empty_df))
    assert rows_of(decoded_df) == [] and ("n_tokens", "string") not in decoded_df.dtypes


def test_sample_digests_match_reference(spark, data_dir, expected_ids):
    expected = {}
    for row in pq.read_table(data_dir / "sf0.001/documents.parquet").to_pylist():
        ids = expected_ids(row["text"])
        expected[row["doc_id"]] = {
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(ids)}I", *ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(row["text"].encode()).hexdigest(),
        }
    assert_table(
        bpe.token_digests(spark, str(data_dir / "sf0.001")), "doc_id", expected
    )
