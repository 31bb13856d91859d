"""Merge-on-read table layers and their compaction policy.

Parquet cannot be updated in place, and rewriting a large table for a small batch would cause heavy
write amplification. Each change is instead stored as a layer that adds rows and may carry
tombstones, which logically delete rows of earlier layers by key or by any other column.
"""

import math
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

# Number of hash buckets for a table's `bucket_by` column.
NUM_BUCKETS = 1024

# Minimum number of layers per compaction, and minimum ratio of their total rows to the oldest's.
_COMPACTION_FACTOR = 4


class Layer(NamedTuple):
    """A layer's data paths (``adds``), tombstone paths (``hides``) and total row count.

    ``hides`` is keyed by delete key: the space-separated columns that the tombstones match on.
    ``buckets`` maps a path to a bitmask of the buckets it contains, and ``key_bytes`` maps a path
    to the in-memory size of its keys.
    """

    adds: list[str]
    hides: dict[str, list[str]]
    rows: int = 0
    buckets: dict[str, int] = {}
    key_bytes: dict[str, int] = {}

    def paths_within(self, buckets: Iterable[int] | None) -> list[str]:
        bucket_mask = (
            -1 if buckets is None else sum(1 << bucket for bucket in set(buckets))
        )
        return [path for path in self.adds if self.buckets.get(path, -1) & bucket_mask]

    def hidden_bytes(self, delete_key: str) -> float:
        """Return the in-memory size of a delete key's tombstones, or infinity if not recorded."""
        return sum(
            self.key_bytes.get(path, math.inf)
            for path in self.hides.get(delete_key, ())
        )


def bucket_expr(column: str) -> str:
    return f"pmod(xxhash64({column}), {NUM_BUCKETS})"


def merge_layers(*layers: Layer) -> Layer:
    """Merge the layers' file lists into one layer. No layer should delete rows of another."""
    data_paths = []
    tombstone_paths = defaultdict(list)
    buckets = {}
    key_bytes = {}
    for layer in layers:
        data_paths = data_paths + layer.adds
        buckets = buckets | layer.buckets
        key_bytes |= layer.key_bytes
        for delete_key in filter(layer.hides.get, layer.hides):
            tombstone_paths[delete_key] += layer.hides[delete_key]
    return Layer(
        data_paths,
        dict(tombstone_paths),
        sum(layer.rows for layer in layers),
        buckets,
        key_bytes,
    )


def joined(layers: list[Layer]) -> list[Layer]:
    """Merge each append-only layer into the previous layer, without rewriting any files."""
    merged_layers = layers[:1]
    for layer in layers[1:]:
        merged_layers.append(
            layer if layer.hides else merge_layers(merged_layers.pop(), layer)
        )
    return merged_layers


def select_layers_to_compact(layers: list[Layer]) -> list[Layer]:
    """Return the most recent layers that are due for compaction, never including the base layer.

    Compaction is size-tiered: a layer is eligible only once later layers have outgrown it. This
    keeps both the rewrites per row and the number of layers logarithmic in the table's size.
    """
    for start in range(1, len(layers) - _COMPACTION_FACTOR + 1):
        if _COMPACTION_FACTOR * layers[start].rows <= sum(
            layer.rows for layer in layers[start:]
        ):
            return layers[start:]
    return []
