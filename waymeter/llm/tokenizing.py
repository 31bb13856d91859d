"""Tokenize text using any tokenizer file supported by the ``tokenizers`` library."""

import json
import re
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from waymeter.llm.arrays import (
    IS_ASCII_SPACE,
    byte_class,
    iter_text_slices,
    sizes_to_offsets,
    unpack_bytes,
)
from waymeter.llm.bpe import to_characters
from waymeter.llm.frames import limit_arrow_batch_size, text_or_empty
from waymeter.llm.token_ids import (
    SegmentCache,
    TokenSequences,
    get_token_ids_type,
    pack_ids,
)

SLICE_BYTES = 2 * 2**20
_REMEMBERED_BYTES = 128 * 2**20

# The normalizer and pre-tokenizer pipeline used by the public word-level BPE tokenizers.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_PUNCTUATION = ".,;:!?"
_IS_STOP, _IS_LETTER, _IS_CAPITAL = map(
    byte_class, (f"[{_PUNCTUATION}]", "[A-Za-z]", "[A-Z]")
)

# The UTF-8 lead byte of U+0300. No lower code point combines with the preceding character.
_FIRST_COMBINING_MARK_BYTE = 0xCC

# Matches words for which the normalization and splitting above reduce to lowercasing.
_LATIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


class TextEncoder:
    """Wraps a tokenizer file so tasks can call it on text batches cleaned by ``sanitize_utf8``."""

    def __init__(
        self, spark: SparkSession, tokenizer_file: str, specials_as_text: bool = False
    ):
        config_json = Path(tokenizer_file).read_text(encoding="utf-8")
        self._by_words = _supports_word_splitting(json.loads(config_json))
        self._specials_as_text = specials_as_text
        # Workers reuse their copy of a broadcast across tasks, so the cache stored in it persists.
        self._per_worker = spark.sparkContext.broadcast({"definition": config_json})

    def __call__(self, texts: pa.Array) -> TokenSequences:
        data, offsets = unpack_bytes(texts)
        segmented = (
            _pretokenize(data, offsets) if self._by_words else (data, offsets, offsets)
        )
        return self._memory().encode(*segmented)

    def _memory(self) -> SegmentCache:
        worker_state = self._per_worker.value
        if "memory" not in worker_state:
            tokenizer = Tokenizer.from_str(worker_state["definition"])
            tokenizer.no_truncation()
            tokenizer.no_padding()
            tokenizer.encode_special_tokens = self._specials_as_text
            encode = partial(_encode_segments, tokenizer, self._by_words)
            worker_state["memory"] = SegmentCache(encode, _REMEMBERED_BYTES)
        return worker_state["memory"]


def sanitize_utf8(text_column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(text_column))


def tokenize_texts(
    df: DataFrame,
    tokenizer_file: str,
    text_column: str = "text",
    packed: bool = False,
    specials_as_text: bool = False,
) -> DataFrame:
    """Add a ``token_ids`` column that encodes each full text, without adding special tokens.

    The ids are an array or, if ``packed``, a binary value of little-endian 32-bit integers. Special
    token strings in the text are encoded as special tokens unless ``specials_as_text`` is set.

    Null or empty text produces no tokens, and invalid UTF-8 bytes are replaced with U+FFFD.
    Truncation and padding are disabled regardless of the tokenizer file's settings. Duplicate rows
    are kept, and empty input yields empty output.
    """
    encoder = TextEncoder(df.sparkSession, tokenizer_file, specials_as_text)

    @F.arrow_udf(get_token_ids_type(packed))
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches, SLICE_BYTES):
            yield pack_ids(*encoder(texts), packed)

    limit_arrow_batch_size(df.sparkSession)
    return df.withColumn("token_ids", tokenize(sanitize_utf8(text_column)))


def _supports_word_splitting(config: dict) -> bool:
    """Return whether ``_pretokenize`` is guaranteed not to change this tokenizer's output."""
    is_never_split = re.compile(rf"[^\w\s{_PUNCTUATION}][^\s{_PUNCTUATION}]*").fullmatch
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and not config["model"].get("dropout")
        and all(is_never_split(token["content"]) for token in config["added_tokens"])
    )


def _pretokenize(
    data: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into frequently recurring segments to improve the cache hit rate.

    Removes whitespace, splits off punctuation that follows a letter, and lowercases a leading
    capital. Returns the remaining bytes, the segment offsets and the adjusted text offsets.
    """
    is_non_space = ~IS_ASCII_SPACE.take(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~is_non_space[:-1] | _IS_LETTER.take(data[:-1]) & _IS_STOP.take(
        data[1:]
    )
    is_boundary[text_offsets] = True
    stripped = data[is_non_space]
    segment_offsets = np.flatnonzero(is_boundary[np.r_[is_non_space, True]])
    capital_idx = segment_offsets[:-1][_IS_CAPITAL.take(stripped[segment_offsets[:-1]])]
    stripped[
        capital_idx[
            stripped.take(capital_idx + 1, mode="clip") < _FIRST_COMBINING_MARK_BYTE
        ]
    ] += ord("a") - ord("A")
    return (
        stripped,
        segment_offsets,
        text_offsets - np.flatnonzero(~is_non_space).searchsorted(text_offsets),
    )


def _encode_segments(
    tokenizer: Tokenizer, by_words: bool, segments: list[str]
) -> TokenSequences:
    """Encode segments into token ids.

    With ``by_words``, plain Latin words are passed directly to the model, which takes a third of
    the time of the full tokenizer pipeline.
    """
    model = tokenizer.model

    def encode(segment: str) -> list[int]:
        if by_words and _LATIN_WORD.fullmatch(segment):
            return [
                token.id
                for token in model.tokenize(to_characters(segment.lower().encode()))
            ]
        return tokenizer.encode(segment, add_special_tokens=False).ids

    encoded = list(map(encode, segments))
    return np.fromiter(chain.from_iterable(encoded), np.uint32), sizes_to_offsets(
        list(map(len, encoded))
    )
