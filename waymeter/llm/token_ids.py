"""In-memory token id representation for tasks: a flat array of ids plus an offset for each text."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from waymeter.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    pack_bytes,
    unpack_bytes,
)

TokenSequences = tuple[np.ndarray, np.ndarray]

_SEGMENTS_PER_CALL = 1000

# Memory overhead of a cache entry, excluding its content.
_CACHE_ENTRY_BYTES = 120


class SegmentCache:
    """Caches tokenizer output for each distinct segment until the ``max_bytes`` limit is reached."""

    def __init__(self, tokenize: Callable[[list[str]], TokenSequences], max_bytes: int):
        self._tokenize = tokenize
        self._free_bytes = max_bytes
        self._known: dict[str, bytes] = {}

    def encode(
        self, data: np.ndarray, segment_offsets: np.ndarray, text_offsets: np.ndarray
    ) -> TokenSequences:
        """Encode the segments of ``data`` and return the token ids with an offset for each text."""
        dict_array = (
            pack_bytes(data, segment_offsets)
            .view(pa.large_string())
            .dictionary_encode()
        )
        segments = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        tokens = list(map(self._known.get, segments))
        cache_misses = [i for i, cached in enumerate(tokens) if cached is None]
        for start in range(0, len(cache_misses), _SEGMENTS_PER_CALL):
            indices = cache_misses[start : start + _SEGMENTS_PER_CALL]
            for i, encoded in zip(indices, self._learn([segments[i] for i in indices])):
                tokens[i] = encoded
        ids, id_offsets = unpack_ids(
            pa.array(tokens, pa.large_binary()).take(dict_array.indices)
        )
        return (
            ids.view(np.int32),
            id_offsets[np.searchsorted(segment_offsets, text_offsets)],
        )

    def _learn(self, segments: list[str]) -> np.ndarray:
        ids, offsets = self._tokenize(segments)
        tokens = pack_ids(ids, offsets, packed=True).to_numpy(zero_copy_only=False)
        if self._free_bytes > 0:
            self._known.update(zip(segments, tokens))
            self._free_bytes -= (
                _CACHE_ENTRY_BYTES * len(segments)
                + sum(map(len, segments))
                + ids.nbytes
            )
        return tokens


def get_token_ids_type(packed: bool) -> str:
    return "binary" if packed else "array<int>"


def pack_ids(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    """Return each text's ids as an array or, if ``packed``, as little-endian 32-bit binary."""
    if packed:
        return pack_bytes(ids.astype("<u4"), 4 * offsets).cast(pa.binary())
    return to_list_array(ids.astype(np.int32), offsets)


def as_packed(sequences: pa.Array) -> pa.Array:
    """Convert either format to packed binary. Null or out-of-range ids become 0xFFFFFFFF."""
    if not pa.types.is_list(sequences.type):
        return sequences
    ids = sequences.flatten().cast(pa.int64()).fill_null(-1).to_numpy()
    offsets = sizes_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
    return pack_ids(ids.clip(-1, 2**32 - 1), offsets, packed=True)


def unpack_ids(sequences: pa.Array) -> TokenSequences:
    """Invert ``pack_ids`` for either format. Null sequences are treated as empty."""
    data, offsets = unpack_bytes(as_packed(sequences))
    if (offsets % 4).any():
        raise ValueError("Packed token ids must take four bytes each.")
    return data.view("<u4"), offsets // 4
