"""Spherical k-means on one block of unit vectors, and probe count estimation for its cells."""

import math

import numpy as np

from semgraph.functions.matrices import (
    UnitRows,
    batch_slices,
    sum_by_label,
    normalize_rows,
)
from semgraph.model import MAX_K

# Stop iterating once at least this fraction of vectors keep their cluster assignment.
CONVERGENCE_THRESHOLD = 0.97
# Margin of error for measured recall, at two standard errors.
RECALL_ERROR = 0.02
# Minimum number of candidates per requested hit, regardless of how well the data clusters.
OVERSAMPLING = 6


def nearest_centroids(
    unit_vectors: np.ndarray | UnitRows, centroids: np.ndarray
) -> np.ndarray:
    """Return each row's nearest centroid, treating floating-point noise as a tie."""
    directions = normalize_rows(centroids).T
    nearest = np.empty(len(unit_vectors), np.int64)
    for batch in batch_slices(len(unit_vectors), len(centroids)):
        nearest[batch] = (unit_vectors[batch] @ directions).round(10).argmax(axis=1)
    return nearest


def kmeans(
    unit_vectors: np.ndarray | UnitRows, initial_centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return contiguous cluster labels and centroids that are each cluster's exact mean direction.

    Every iteration that reassigns a vector lowers the total distance, which guarantees convergence.
    """
    nearest = nearest_centroids(unit_vectors, initial_centroids)
    while True:
        labels = np.unique(nearest, return_inverse=True)[1]
        centroids = normalize_rows(sum_by_label(unit_vectors, labels)[1])
        nearest = nearest_centroids(unit_vectors, centroids)
        if np.mean(nearest == labels) >= CONVERGENCE_THRESHOLD:
            return labels, centroids


def required_sample_size(recall: float) -> int:
    """Return the number of sample queries needed to measure recall within ``RECALL_ERROR``.

    Assumes worst-case variance, where each query finds either all of its neighbours or none.
    """
    return math.ceil(4 * max(recall * (1 - recall), RECALL_ERROR) / RECALL_ERROR**2)


def estimate_probe_counts(
    sample_queries: np.ndarray,
    hit_cells: np.ndarray,
    centroids: np.ndarray,
    recall: float,
) -> np.ndarray:
    """Estimate how many cells to probe to reach ``recall``; entry ``j`` is for the top ``2**j``.

    Counts depend on how well the data clusters, so they are measured: ``hit_cells`` holds the cells
    of each sample query's exact top ``MAX_K`` hits. Beyond that, doubling k doubles the count.
    """
    similarities = (sample_queries @ normalize_rows(centroids).T).round(10)
    cell_ranks = (
        np.argsort(np.argsort(-similarities, axis=1, kind="stable"), axis=1) + 1
    )
    return probe_curve(
        np.take_along_axis(cell_ranks, hit_cells, axis=1), len(centroids), recall
    )


def probe_curve(
    hit_cell_ranks: np.ndarray, num_cells: int, recall: float
) -> np.ndarray:
    """Compute the ``estimate_probe_counts`` result from the per-query rank of each hit's cell."""
    if not hit_cell_ranks.size:
        return np.array([num_cells], np.int32)
    k_values = 2 ** np.arange(MAX_K.bit_length())
    counts = [math.ceil(np.quantile(hit_cell_ranks[:, :k], recall)) for k in k_values]
    while counts[-1] < num_cells:
        counts.append(min(2 * counts[-1], num_cells))
    return np.maximum.accumulate(counts).astype(np.int32)
