"""Connected components of a graph that is small enough for one task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_EDGES_PER_CHUNK = 2**20


def label_components(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Given edges ``a``, ``b``, label each ``node`` with the minimum id in its ``component``."""
    edges = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edges:
        return
    nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "component": nodes[root]})


def thin_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run ``label_components`` on one chunk of edges at a time to bound memory use."""
    chunk, num_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        if (num_edges := num_edges + len(batch)) >= _EDGES_PER_CHUNK:
            yield from label_components(chunk)
            chunk, num_edges = [], 0
    yield from label_components(chunk)
