"""Eigendecomposition of a scatter matrix using one-sided Jacobi on its pivoted Cholesky factor.

Given the factorization ``L @ L.T``, the columns of L are rotated until they are orthogonal. Their
squared norms are then the eigenvalues and their directions the eigenvectors (Veselic and Hari,
1989). Small eigenvalues retain their relative accuracy even when others are much larger, which
matters because whitening divides by them.
"""

from collections.abc import Iterator

import numpy as np

_EPSILON = np.finfo(np.float64).eps

# Rounding errors allowed per entry of an aggregated scatter matrix, on top of one per dimension.
_ROUNDOFF_FACTOR = 256

_MAX_SWEEPS = 60
_BLOCK_COLUMNS = 16


def eigenpairs(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order and their unit eigenvectors as rows.

    Signs are chosen so that each eigenvector's largest-magnitude entry is positive.
    """
    rotated = orthogonalize(pivoted_cholesky(scatter))
    norms = np.linalg.norm(rotated, axis=1)
    order = np.argsort(-norms, kind="stable")
    vectors = rotated[order] / norms[order, None]
    is_negative = vectors.max(axis=1, initial=0) < -vectors.min(axis=1, initial=0)
    return norms[order] ** 2, np.where(is_negative[:, None], -vectors, vectors)


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """Return the columns of the Cholesky factor L as rows. L is triangular in pivot order.

    Each step pivots on the largest residual diagonal entry. Entries within rounding error of zero
    are never selected, so the number of columns equals the rank of the matrix.
    """
    dim = len(scatter)
    columns = np.zeros((dim, dim))
    residual_diag = scatter.diagonal().copy()
    noise_floor = (dim + _ROUNDOFF_FACTOR) * _EPSILON * residual_diag
    is_unpivoted = np.ones(dim, bool)
    for rank in range(dim):
        candidates = np.where(
            is_unpivoted & (residual_diag > noise_floor), residual_diag, 0
        )
        pivot = candidates.argmax()
        if not candidates[pivot]:
            return columns[:rank]
        residual = scatter[pivot] - columns[:rank, pivot] @ columns[:rank]
        columns[rank] = is_unpivoted * residual / np.sqrt(residual_diag[pivot])
        noise_floor = np.maximum(
            noise_floor, noise_floor[pivot] * columns[rank] ** 2 / residual_diag[pivot]
        )
        residual_diag -= columns[rank] ** 2
        is_unpivoted[pivot] = False
    return columns


def orthogonalize(columns: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns, given as rows, until all are orthogonal to working precision.

    Columns are processed in blocks. The rotations for each pair of blocks are computed from their
    Gram matrix and applied as one matrix product, to avoid rewriting long columns per rotation.
    """
    num_columns, dim = columns.shape
    tolerance = 4 * np.sqrt(dim) * _EPSILON
    block_size = min(_BLOCK_COLUMNS, num_columns // 2 + 1)
    blocks = np.zeros((max(2, -(-num_columns // block_size)), block_size, dim))
    rotated = blocks.reshape(-1, dim)[:num_columns]
    rotated[:] = columns
    for _ in range(_MAX_SWEEPS):
        changed = [
            _rotate_blocks(blocks, *pairs, tolerance)
            for pairs in _round_robin(len(blocks))
        ]
        if not any(changed):
            return rotated
    raise ArithmeticError("The Jacobi rotations did not converge.")


def _round_robin(count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every index pair once, in rounds of disjoint pairs that can be rotated together."""
    indices = np.arange(count)
    for index_sum in range(count):
        partners = (index_sum - indices) % count
        yield indices[indices < partners], partners[indices < partners]


def _rotate_blocks(
    blocks: np.ndarray, left: np.ndarray, right: np.ndarray, tolerance: float
) -> bool:
    """Run one in-place sweep over each block pair and return whether any columns were rotated."""
    columns = np.hstack([blocks[left], blocks[right]])
    gram, rotation = columns @ columns.mT, None
    for p, q in _round_robin(columns.shape[1]):
        if (step := _jacobi_rotations(gram, p, q, tolerance)) is not None:
            gram = step @ gram @ step.mT
            rotation = step if rotation is None else step @ rotation
    if rotation is not None:
        blocks[left], blocks[right] = np.hsplit(rotation @ columns, 2)
    return rotation is not None


def _jacobi_rotations(
    gram: np.ndarray, left: np.ndarray, right: np.ndarray, tolerance: float
) -> np.ndarray | None:
    """Return one rotation per Gram matrix that orthogonalizes the given disjoint column pairs.

    Returns None if all pairs are already orthogonal.
    """
    norms = np.sqrt(np.abs(gram.diagonal(axis1=1, axis2=2)))
    needs_rotation = (
        np.abs(gram[:, left, right]) > tolerance * norms[:, left] * norms[:, right]
    )
    if not needs_rotation.any():
        return None
    batch_idx, pair_idx = needs_rotation.nonzero()
    p, q = left[pair_idx], right[pair_idx]
    zeta = (gram[batch_idx, q, q] - gram[batch_idx, p, p]) / (2 * gram[batch_idx, p, q])
    tangent = np.copysign(1, zeta) / (np.abs(zeta) + np.hypot(1, zeta))
    cosine = 1 / np.hypot(1, tangent)
    rotation = np.tile(np.eye(gram.shape[1]), (len(gram), 1, 1))
    rotation[batch_idx, p, p] = rotation[batch_idx, q, q] = cosine
    rotation[batch_idx, p, q], rotation[batch_idx, q, p] = (
        -cosine * tangent,
        cosine * tangent,
    )
    return rotation
