"""Score a block of candidates against a block of anchors, pruning along a spanning tree of the anchors.

By the Cauchy-Schwarz inequality, a candidate's scores for two anchors differ by at most the distance between the
anchors times the candidate's norm. A parent's scores therefore bound its children's, and only candidates whose
bounds overlap one of a child's score windows are rescored. For the rest, the widened bounds propagate down the tree.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from signalmill.llm.batches import flatten_lists

# Up to this squared norm, any score multiplied by 100 fits in 64 bits.
MAX_SQUARED_NORM = 2**56
# To absorb floating-point error, bounds are widened at each edge by this fraction of the maximum possible score.
_BOUND_TOLERANCE = 1e-12


def to_exact_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Zero-pad integer vectors into equal-width matrices, using the fastest dtype that keeps inner products exact."""
    flattened = [flatten_lists(column.combine_chunks()) for column in columns]
    width = max(np.diff(offsets).max(initial=0) for _, offsets in flattened)
    matrices = [
        np.zeros((len(offsets) - 1, width), np.int64) for _, offsets in flattened
    ]
    for matrix, (values, offsets) in zip(matrices, flattened):
        matrix[np.arange(width) < np.diff(offsets)[:, None]] = values.to_numpy()
    max_sq_norm = max(_l2_norms(matrix).max(initial=0) for matrix in matrices) ** 2
    if max_sq_norm > MAX_SQUARED_NORM:
        raise ValueError(
            "the vectors are too long for 64-bit scores; use a smaller scale"
        )
    dtype = (
        np.float32
        if max_sq_norm < 2**23
        else np.float64 if max_sq_norm < 2**52 else np.int64
    )
    return [matrix.astype(dtype) for matrix in matrices]


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(np.float64), axis=1)


def build_spanning_tree(anchors: np.ndarray) -> tuple[list[list[int]], np.ndarray]:
    """Build a minimum spanning tree with Prim's algorithm; return each anchor's children and distance to its parent.

    The root is anchor 0. Children are sorted by descending subtree size, so a depth-first traversal that visits
    the last child first only needs to keep bounds for O(log n) anchors.
    """
    points = anchors.astype(np.float64)
    num_anchors = len(anchors)
    squared_norms = (points * points).sum(axis=1)
    parents = np.zeros(num_anchors, int)
    min_distances = np.full(num_anchors, np.inf)
    unvisited = np.ones(num_anchors, bool)
    order = [0]
    while len(order) < num_anchors:
        current = order[-1]
        unvisited[current], min_distances[current] = False, np.inf
        distances = (
            squared_norms + squared_norms[current] - 2 * (points @ points[current])
        )
        is_closer = unvisited & (distances < min_distances)
        parents[is_closer], min_distances[is_closer] = current, distances[is_closer]
        order.append(min_distances.argmin())
    subtree_sizes = np.ones(num_anchors, int)
    children = [[] for _ in order]
    for anchor in order[:0:-1]:
        subtree_sizes[parents[anchor]] += subtree_sizes[anchor]
    for anchor in np.argsort(-subtree_sizes, kind="stable")[1:]:
        children[parents[anchor]].append(anchor)
    return children, _l2_norms(points - points[parents])


def score_candidates_with_pruning(
    anchors: np.ndarray, windows: Sequence[np.ndarray], candidates: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each anchor's index, the indices of candidates that may score within its windows, and their exact scores.

    ``windows`` holds ``(min_score, max_score)`` rows per anchor. The root has no parent, so it scores all candidates.
    """
    children, edge_lengths = build_spanning_tree(anchors)
    norms = _l2_norms(candidates)
    padded_edge_lengths = edge_lengths + _BOUND_TOLERANCE * _l2_norms(anchors).max()
    stack = [(0, np.zeros(len(norms)), np.full(len(norms), np.inf))]
    while stack:
        anchor, last_scores, margins = stack.pop()
        margins = margins + padded_edge_lengths[anchor] * norms
        lower = last_scores - margins
        upper = last_scores + margins
        overlapping = np.flatnonzero(
            ((upper >= windows[anchor][:, :1]) & (lower <= windows[anchor][:, 1:])).any(
                0
            )
        )
        scores = (
            candidates
            if len(overlapping) == len(candidates)
            else candidates[overlapping]
        ) @ anchors[anchor]
        yield anchor, overlapping, scores.astype(np.int64)
        if children[anchor]:
            last_scores = last_scores.copy()
            last_scores[overlapping], margins[overlapping] = scores, 0
            stack += [(child, last_scores, margins) for child in children[anchor]]


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` scores in descending score order, breaking ties by lowest index."""
    threshold = (
        np.partition(scores, -k)[-k] if len(scores) > k else scores.min(initial=0)
    )
    indices = np.flatnonzero(scores >= threshold)
    return indices[np.argsort(-scores[indices], kind="stable")[:k]]
