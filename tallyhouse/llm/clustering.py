"""Spherical k-means on a bounded sample of vectors."""

import numpy as np

_ROWS_PER_BATCH = 4096


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row. All-zero rows are left unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.where(norms > 0, norms, 1)[:, None]


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the centroid with the largest inner product for each row. Requires at least one row."""
    batch_starts = range(0, len(vectors), _ROWS_PER_BATCH)
    return np.concatenate(
        [
            (vectors[start : start + _ROWS_PER_BATCH] @ centroids.T).argmax(1)
            for start in batch_starts
        ]
    )


def spherical_k_means(
    vectors: np.ndarray, clusters: int, iterations: int = 10, seed: int = 0
) -> np.ndarray:
    """Fit up to `clusters` unit-length centroids to L2-normalized rows. Empty clusters are dropped."""
    centroids = vectors[
        np.random.default_rng(seed).permutation(len(vectors))[:clusters]
    ]
    for _ in range(iterations):
        assignments = nearest_centroids(vectors, centroids)
        order = np.argsort(assignments, stable=True)
        _, cluster_starts = np.unique(assignments[order], return_index=True)
        centroids = normalize_rows(
            np.stack(
                [
                    vectors[members].sum(0)
                    for members in np.split(order, cluster_starts[1:])
                ]
            )
        )
    return centroids
