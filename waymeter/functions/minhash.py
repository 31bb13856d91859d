"""MinHash signatures (Broder, 1997) for sets of integers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from waymeter.functions.vertices import pack_lists


def minhash_prefixes(items: str, trees: range, depths: list[int]) -> Column:
    """Hash each tree's MinHash signature prefix at each depth, ordered by tree and then depth.

    Two non-empty sets with Jaccard similarity s collide at depth d with probability s^d.
    """

    @F.arrow_udf("array<bigint>")
    def hash_prefixes(sets: pa.Array) -> pa.Array:
        sizes = sets.value_lengths().to_numpy()
        offsets = np.cumsum(sizes) - sizes
        elements = sets.flatten().to_numpy()
        hashes = np.empty((len(sets), len(trees), len(depths)), np.int64)
        for tree_idx, tree in enumerate(trees):
            coeffs = (
                np.random.default_rng(tree).integers(-(2**63), 2**63, (depths[-1], 2))
                | 1
            )
            signature = [
                np.minimum.reduceat(elements * a, offsets) * b for a, b in coeffs
            ]
            hashes[:, tree_idx] = np.cumsum(signature, axis=0)[np.array(depths) - 1].T
        return pack_lists(
            pa.array(hashes.ravel()), np.full(len(sets), len(trees) * len(depths))
        )

    return hash_prefixes(F.expr(f"transform({items}, item -> xxhash64(item))"))
