"""Pairwise distances between the term distributions of the groups in a tile, using one-hot matrix products.

Within a group, a term's weight depends only on its count. The distance between two groups can therefore be computed
from their *contingency table*: the number of terms with count ``c`` in one group and count ``d`` in the other. With
one indicator column per group and count level, a single matrix product yields all the contingency tables.
"""

from dataclasses import dataclass

import numpy as np

# Maximum terms and levels per side of a matrix product. The sums stay far below 2^24, so float32 is exact.
BLOCK_TERMS = 1024
BLOCK_LEVELS = 768


@dataclass(frozen=True)
class Levels:
    """Count levels for a block of terms and groups. ``columns[t, g]`` is the level of term t in group g."""

    columns: np.ndarray
    prices: np.ndarray
    group_starts: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, weights: np.ndarray) -> "Levels":
        """Encode each group's distinct counts as levels, given term-by-group matrices of counts and weights."""
        offsets = np.arange(counts.shape[1]) * (counts.max() + 1)
        levels, first_indices, columns = np.unique(
            counts + offsets, return_index=True, return_inverse=True
        )
        return cls(
            columns.reshape(counts.shape),
            weights.ravel()[first_indices],
            np.searchsorted(levels, offsets),
        )

    def indicators(self) -> np.ndarray:
        """Return the one-hot term-by-level matrix."""
        matrix = np.zeros((len(self.columns), len(self.prices)), np.float32)
        np.put_along_axis(matrix, self.columns, 1, axis=1)
        return matrix


def build_contingency_tables(left: Levels, right: Levels) -> np.ndarray:
    """Count the terms shared by each pair of a left level and a right level."""
    indicators = left.indicators()
    return (
        indicators.T @ (indicators if right is left else right.indicators())
    ).astype(np.int64)


def compute_pairwise_distances(
    counts: np.ndarray, weights: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Return the L1 distance between the term weights of each ``left`` group and each ``right`` group.

    ``counts`` and ``weights`` are term-by-group matrices. Terms are sorted by frequency, since a block of rare terms
    has few levels, and blocks are split in half until their matrix product is small enough.
    """
    distances = np.zeros((left.stop - left.start, right.stop - right.start), np.int64)
    by_frequency = counts.sum(axis=1).argsort()
    blocks = [
        by_frequency[start : start + BLOCK_TERMS]
        for start in range(0, len(counts), BLOCK_TERMS)
    ]
    while blocks:
        terms = blocks.pop()
        left_levels = Levels.of(counts[terms, left], weights[terms, left])
        right_levels = (
            left_levels
            if right == left
            else Levels.of(counts[terms, right], weights[terms, right])
        )
        if (
            len(terms) > 1
            and max(len(left_levels.prices), len(right_levels.prices)) > BLOCK_LEVELS
        ):
            blocks += np.array_split(terms, 2)
            continue
        weighted_diffs = build_contingency_tables(left_levels, right_levels) * np.abs(
            left_levels.prices[:, None] - right_levels.prices
        )
        distances += np.add.reduceat(
            np.add.reduceat(weighted_diffs, right_levels.group_starts, axis=1),
            left_levels.group_starts,
        )
    return distances
