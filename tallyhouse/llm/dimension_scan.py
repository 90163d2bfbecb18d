"""Nearest-neighbor scan of one inverted list for a batch of queries, one block of dimensions at a time.

After a random rotation, the fraction of a squared distance in the first d of D dimensions follows a Beta(d/2,
(D - d)/2) distribution, regardless of the vectors. A partial distance therefore tests the hypothesis that a candidate
is within the distance threshold. If it is rejected, the candidate is pruned and its remaining blocks are never read.

See Gao and Long, "High-dimensional approximate nearest neighbor search: with reliable and efficient distance
comparison operations" (2023), and Kuffo, Krippner and Boncz, "PDX: a data layout for vector similarity search" (2025).
"""

from dataclasses import dataclass
from math import sqrt

import numpy as np

from tallyhouse.llm.arrays import concat_ranges, run_offsets

BLOCK_DIMENSIONS = 16

# Pruning cutoff, in standard deviations above the expected distance fraction. This wrongly prunes under 1% of the
# candidates exactly at the threshold, and far fewer of the closer ones.
SIGNIFICANCE = 3.0

# Tolerance for rounding error in squared distances between single-precision unit vectors.
_TOLERANCE = 1e-5
_PAIRS_PER_BATCH = 2**18


def column_blocks(unit_vectors: np.ndarray) -> list[np.ndarray]:
    """Split rotated unit vectors into one contiguous array per block of dimensions."""
    starts = range(0, unit_vectors.shape[1], BLOCK_DIMENSIONS)
    return [
        unit_vectors[:, start : start + BLOCK_DIMENSIONS].astype(np.float32)
        for start in starts
    ]


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise inner products, summing in dimension order so equal vectors score identically in every task."""
    return np.cumsum(left * right, axis=1)[:, -1]


def top_k_per_query(
    queries: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top `k` scores, breaking ties by smallest id."""
    order = np.lexsort((vec_ids, -scores, queries))
    query_offsets = run_offsets(queries[order])
    return order[
        concat_ranges(query_offsets[:-1], np.minimum(np.diff(query_offsets), k))
    ]


@dataclass
class Vectors:
    """Original vectors in double precision, along with their rotated unit vectors in column blocks."""

    ids: np.ndarray
    originals: np.ndarray
    blocks: list[np.ndarray]

    def __getitem__(self, rows: slice) -> "Vectors":
        return Vectors(
            self.ids[rows], self.originals[rows], [block[rows] for block in self.blocks]
        )


class ListScan:
    def __init__(self, candidates: Vectors, significance: float = SIGNIFICANCE):
        self._candidates = candidates
        self._norms = np.linalg.norm(candidates.originals, axis=1)
        n_dims = candidates.originals.shape[1]
        dim_fractions = (
            np.cumsum([block.shape[1] for block in candidates.blocks]) / n_dims
        )
        self._shares = [
            min(1.0, frac + significance * sqrt(2 * frac * (1 - frac) / (n_dims + 2)))
            for frac in dim_fractions
        ]
        self.blocks_read = 0

    def search(
        self, queries: Vectors, thresholds: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query id, candidate id, inner product) for each query's top `k` candidates meeting its threshold."""
        batch_size = max(_PAIRS_PER_BATCH // len(self._norms), 1)
        batches = (
            slice(start, start + batch_size)
            for start in range(0, len(thresholds), batch_size)
        )
        results = [
            self._search(queries[batch], thresholds[batch], k) for batch in batches
        ]
        return tuple(np.concatenate(column) for column in zip(*results, strict=True))

    def _search(
        self, queries: Vectors, thresholds: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        candidates = self._candidates
        # Convert the inner product thresholds to upper bounds on the squared distance between unit vectors.
        bounds = (
            2
            + _TOLERANCE
            - np.outer(
                2 * thresholds / np.linalg.norm(queries.originals, axis=1),
                1 / self._norms,
            )
        )
        query_block = queries.blocks[0]
        candidate_block = candidates.blocks[0]
        sq_dists = (
            np.square(query_block).sum(1)[:, None]
            + np.square(candidate_block).sum(1)
            - 2 * query_block @ candidate_block.T
        )
        active = np.flatnonzero(
            (sq_dists <= self._shares[0] * bounds)
            & (queries.ids[:, None] != candidates.ids)
        )
        self.blocks_read += sq_dists.size
        (rows, columns), sq_dists, bounds = (
            np.divmod(active, len(candidate_block)),
            sq_dists.take(active),
            bounds.take(active),
        )
        for next_query_block, candidate_block, frac in zip(
            queries.blocks[1:], candidates.blocks[1:], self._shares[1:], strict=True
        ):
            self.blocks_read += len(rows)
            diffs = next_query_block.take(rows, axis=0) - candidate_block.take(
                columns, axis=0
            )
            sq_dists += np.einsum("ij,ij->i", diffs, diffs)
            active = np.flatnonzero(sq_dists <= frac * bounds)
            rows, columns, sq_dists, bounds = (
                rows[active],
                columns[active],
                sq_dists[active],
                bounds[active],
            )

        scores = np.empty(len(rows))
        batch_size = max(_PAIRS_PER_BATCH // queries.originals.shape[1], 1)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(rows), batch_size)
        ):
            scores[batch] = inner_products(
                queries.originals[rows[batch]], candidates.originals[columns[batch]]
            )
        top_k = top_k_per_query(rows, candidates.ids[columns], scores, k)
        return queries.ids[rows[top_k]], candidates.ids[columns[top_k]], scores[top_k]
