"""NumPy kernels that the models run inside Spark tasks, one batch or tile at a time."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def matrix_to_list_array(
    matrix: np.ndarray, mask: np.ndarray | None = None
) -> pa.ListArray:
    """Convert matrix rows to an Arrow list array, optionally keeping only the entries where `mask` is true."""
    mask = np.ones(matrix.shape, bool) if mask is None else mask
    offsets = np.concatenate([[0], mask.sum(axis=1).cumsum()]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, matrix[mask])


def rank_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Rank the centroids for each vector, with 0 for the nearest. Rounding suppresses floating-point noise."""
    return (
        (-vectors @ centroids.T).round(9).argsort(axis=1, stable=True).argsort(axis=1)
    )


def top_k_matches(
    ids: np.ndarray, peer_ids: np.ndarray, similarity: np.ndarray, k: int
) -> pa.Table:
    """Return the `k` most similar columns for each row as a table of `id`, `peer_id` and `similarity`."""
    k = min(k, len(peer_ids))
    columns = np.argpartition(similarity, -k, axis=1)[:, -k:].ravel()
    rows = np.arange(len(ids)).repeat(k)
    return pa.table(
        {
            "id": ids[rows],
            "peer_id": peer_ids[columns],
            "similarity": similarity[rows, columns],
        }
    )


def summarize_edges(
    queries: pa.Table, members: pa.Table, adjacency: np.ndarray
) -> pa.Table:
    """Return the degree (`links`) and the component's minimum id (`root`) for each `id` that has an edge.

    Each edge is weighted by the neighbouring vector's duplicate count (`copies`).
    """
    ids, copies = (
        np.concatenate([queries[name], members[name]]) for name in ("id", "copies")
    )
    nodes, node_indices = np.unique(ids, return_inverse=True)
    rows, columns = np.nonzero(adjacency)
    left = node_indices[rows]
    right = node_indices[len(queries) + columns]
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root = root[root]
    edge_weights = copies[np.concatenate([len(queries) + columns, rows])]
    degrees = np.bincount(
        np.concatenate([left, right]), edge_weights, len(nodes)
    ).astype(np.int64)
    return pa.table({"id": nodes, "links": degrees, "root": nodes[root]}).filter(
        degrees > 0
    )


def regime_posteriors(
    returns: pa.ListArray, volatility: np.ndarray, transition: np.ndarray
) -> dict:
    """Run forward-backward on a batch of series for a hidden Markov model with zero-mean Gaussian emissions.

    Returns the mask of non-padding entries (`observed`), state probabilities given the returns so far (`filtered`)
    and given all returns (`smoothed`), expected transition counts (`moves`), and the expected sum of squared
    returns per state (`squares`).
    """
    lengths = returns.value_lengths().to_numpy()
    observed = np.arange(lengths.max()) < lengths[:, None]
    padded = np.zeros(observed.shape)
    padded[observed] = returns.flatten().to_numpy()
    density = (
        np.exp(-0.5 * (padded[..., None] / volatility) ** 2) / volatility
        + np.finfo(float).tiny
    )
    density = np.where(
        observed[..., None], density / density.sum(axis=2, keepdims=True), 1.0
    )

    filtered = np.empty_like(density)
    prior = np.ones(len(volatility))
    for day in range(observed.shape[1]):
        joint = prior * density[:, day]
        filtered[:, day] = joint / joint.sum(axis=1, keepdims=True)
        prior = filtered[:, day] @ transition

    smoothed = filtered.copy()
    transition_counts = np.zeros_like(transition)
    for day in reversed(range(observed.shape[1] - 1)):
        smoothing_ratio = smoothed[:, day + 1] / (filtered[:, day] @ transition)
        smoothed[:, day] = filtered[:, day] * (smoothing_ratio @ transition.T)
        transition_counts += transition * (
            filtered[:, day].T @ (smoothing_ratio * observed[:, day + 1, None])
        )
    sum_squares = padded[observed] ** 2 @ smoothed[observed]
    return {
        "observed": observed,
        "filtered": filtered,
        "smoothed": smoothed,
        "moves": transition_counts,
        "squares": sum_squares,
    }
