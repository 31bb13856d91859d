"""Byte-level BPE encoding and decoding, with the tokenizers library over Arrow batches.

The library works on characters, so every byte is mapped to a printable character. Texts are first
split at boundaries no token can cross, and each task caches the tokens of distinct segments.
"""

from collections.abc import Iterator
from functools import partial
from sys import intern

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from waymeter.llm.arrays import (
    IS_ASCII_SPACE,
    to_list_array,
    iter_text_slices,
    sizes_to_offsets,
    pack_bytes,
    unpack_bytes,
)
from waymeter.llm.frames import (
    limit_arrow_batch_size,
    quoted_col,
    read_table,
    text_or_empty,
    expand_struct,
)
from waymeter.llm.token_ids import (
    SegmentCache,
    TokenSequences,
    as_packed,
    get_token_ids_type,
    pack_ids,
    unpack_ids,
)
from waymeter.llm.vocabularies import read_ranks

# Printable Latin-1 bytes map to themselves; the others map to code points starting at 256.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_TO_UNICODE = {
    byte: 256 + n for n, byte in enumerate(sorted({*range(256)} - _PRINTABLE))
}
_UNICODE_TO_BYTE = {code: byte for byte, code in _BYTE_TO_UNICODE.items()}

_IS_SPACE_LEAD_BYTE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

_SLICE_BYTES = 2**20
_REMEMBERED_BYTES = 24 * 2**20

_BINARY_TYPE = pa.large_binary()
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


def to_characters(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_UNICODE)


def to_bytes(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


def load_vocabulary(ranks: str | None = None) -> pa.Array:
    """Load a rank file as an array of token strings indexed by id, with nulls for unused ids."""
    tokens = {rank: to_characters(token) for token, rank in read_ranks(ranks).items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)])


def build_tokenizer(vocabulary: pa.Array) -> Tokenizer:
    """Build a tokenizer that matches tiktoken's encoding for the same ranks.

    Any two tokens that concatenate to a third are merged at that token's rank. Texts are split by
    the GPT-2 pattern, and there are no special tokens.
    """
    ids = {token: rank for rank, token in enumerate(vocabulary.to_pylist()) if token}
    merges = [
        (intern(token[:split_idx]), intern(token[split_idx:]))
        for token in ids
        for split_idx in range(1, len(token))
        if token[:split_idx] in ids and token[split_idx:] in ids
    ]
    tokenizer = Tokenizer(models.BPE(ids, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def encode_texts(
    rows: DataFrame,
    text: str = "text",
    ranks: str | None = None,
    packed: bool = False,
    offsets: bool = True,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize each text, adding ``token_ids`` and the token count ``n_tokens``.

    ``ranks`` is the path of a rank file. The ids are an array, or with ``packed`` one binary
    value of little-endian 32-bit integers. With ``offsets``, ``token_starts`` and ``token_ends``
    give each token's range of code points; tokens that split a character all include it. With
    ``decoded``, the same pass adds the ``decode_tokens`` columns, avoiding a second Python worker.

    A null or empty text has no tokens. Long texts are not truncated, duplicate rows are preserved,
    and empty input produces empty output. Existing columns with the output names are overwritten.
    """
    vocabulary = load_vocabulary(ranks)
    decode_table = _build_decode_table(vocabulary)
    schema = f"token_ids {get_token_ids_type(packed)}, n_tokens bigint"
    if offsets:
        schema += ", token_starts array<int>, token_ends array<int>"
    if decoded:
        schema += ", decoded_bytes binary"

    @F.arrow_udf(schema)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Building the tokenizer here takes half the memory that unpickling one does.
        encoder = _Encoder(build_tokenizer(vocabulary), decode_table)
        for texts in iter_text_slices(batches, _SLICE_BYTES):
            ids, bounds = encoder.encode(texts)
            fields = {
                "token_ids": pack_ids(ids, bounds, packed),
                "n_tokens": np.diff(bounds),
            }
            if offsets:
                fields["token_starts"], fields["token_ends"] = encoder.ranges(
                    ids, bounds
                )
            if decoded:
                fields["decoded_bytes"] = _decode(decode_table, ids, bounds)
            yield pa.record_batch(fields).to_struct_array()

    limit_arrow_batch_size(rows.sparkSession)
    encoded = expand_struct(rows, encode(text_or_empty(text)))
    return _with_decoded_text(encoded) if decoded else encoded


def decode_tokens(
    rows: DataFrame, ids: str = "token_ids", ranks: str | None = None
) -> DataFrame:
    """Decode token ids, packed or in an array, adding ``decoded_bytes`` and ``decoded_text``.

    Bytes are concatenated before UTF-8 decoding, so a character may span tokens. A partial
    character at either end is preserved in the bytes and becomes U+FFFD in the text. Null and
    unknown ids decode to U+FFFD, and a null sequence decodes to an empty value.
    """
    decode_table = _build_decode_table(load_vocabulary(ranks))

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sequences in iter_text_slices(map(as_packed, batches), _SLICE_BYTES):
            yield _decode(decode_table, *unpack_ids(sequences))

    limit_arrow_batch_size(rows.sparkSession)
    return _with_decoded_text(rows.withColumn("decoded_bytes", decode(quoted_col(ids))))


def token_digests(
    spark: SparkSession, source: str, ranks: str | None = None
) -> DataFrame:
    """Encode and decode all documents, returning digests of the token ids and decoded bytes.

    ``covered_chars`` is the last token's end offset, which equals the length of the text.
    """
    documents = read_table(spark, source, "documents")
    encoded = encode_texts(documents, ranks=ranks, packed=True, decoded=True)
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded_bytes, 256) AS decoded_sha256",
        "nvl(try_element_at(token_ends, -1), 0) AS covered_chars",
    )


class _Encoder:
    """Per-task text encoder that caches tokenized segments until the cache is full."""

    def __init__(self, tokenizer: Tokenizer, decode_table: pa.Array):
        data, bounds = unpack_bytes(decode_table)
        is_char_start = data & 0xC0 != 0x80
        tokenize = partial(_tokenize, tokenizer, np.diff(bounds))
        self.memory = SegmentCache(tokenize, _REMEMBERED_BYTES)
        self.characters_begun = np.diff(sizes_to_offsets(is_char_start)[bounds])
        self.continues_character = ~is_char_start[bounds[:-1]]

    def encode(self, texts: pa.Array) -> TokenSequences:
        """Return the flattened token ids of all texts and each text's offset into them."""
        data, bounds = unpack_bytes(texts)
        # The split pattern always starts a match at the last whitespace before other text.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(data[1:])] = (
            IS_ASCII_SPACE[data[:-1]] & ~_IS_SPACE_LEAD_BYTE[data[1:]]
        )
        is_boundary[bounds] = True
        return self.memory.encode(data, np.flatnonzero(is_boundary), bounds)

    def ranges(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Return the start and end offsets of each text's tokens, in code points."""
        char_offsets = sizes_to_offsets(self.characters_begun[ids])
        text_start = np.repeat(char_offsets[bounds[:-1]], np.diff(bounds))
        starts = char_offsets[:-1] - self.continues_character[ids] - text_start
        ends = char_offsets[1:] - text_start
        return to_list_array(starts.astype(np.int32), bounds), to_list_array(
            ends.astype(np.int32), bounds
        )


def _tokenize(
    tokenizer: Tokenizer, byte_counts: np.ndarray, segments: list[str]
) -> TokenSequences:
    """Encode segments in one call, recovering segment boundaries from token byte lengths."""
    (encoding,) = tokenizer.encode_batch_fast([segments], is_pretokenized=True)
    ids = np.array(encoding.ids, np.int32)
    byte_offsets = unpack_bytes(pa.array(segments))[1]
    return ids, np.searchsorted(sizes_to_offsets(byte_counts[ids]), byte_offsets)


def _build_decode_table(vocabulary: pa.Array) -> pa.Array:
    """Build an id-to-bytes lookup table with a final fallback entry for out-of-range ids."""
    tokens = [*vocabulary.to_pylist(), None]
    return pa.array(
        [to_bytes(token) if token else _REPLACEMENT_BYTES for token in tokens],
        _BINARY_TYPE,
    )


def _decode(decode_table: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    data, token_bounds = unpack_bytes(
        decode_table.take(np.minimum(ids, len(decode_table) - 1))
    )
    return pack_bytes(data, token_bounds[bounds]).cast(pa.binary())


def _with_decoded_text(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "decoded_text", F.expr("make_valid_utf8(string(decoded_bytes))")
    )
