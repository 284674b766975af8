"""Apply byte-pair encoding (BPE) merges using segment trees.

Each word's symbols are stored in a row of cells padded to a power-of-two length, with at least one empty cell at the
end. Leaf ``i`` of its tree holds ``rank * width + i`` for the pair starting at cell ``i``, and each internal node holds
the minimum of its children, so the root identifies the leftmost pair with the lowest rank. A merge updates three leaves
and their ancestors. Active cells form a circular linked list, in which the padding separates the word's two ends.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from signalmill.llm.batches import counts_to_offsets, concat_ranges, segment_sums

_EMPTY = -1
# Words padded to at most this width are merged in vectorized batches. Longer words are too rare to benefit.
_MAX_FOREST_WIDTH = 256
_FOREST_CELLS = 2**16


class MergeRules:
    """Ranked BPE merge rules ``(left, right, merged)`` over token ids."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]):
        self._rank_of = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(rules)
        }
        self._no_rank = len(rules)
        self._pairs = pd.Index(list(self._rank_of), dtype=np.int64)
        self._ranks = np.array([*self._rank_of.values(), self._no_rank])
        self._merged = np.array([merged for _, _, merged in rules], np.int64)

    def apply(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge symbols within each word until no rule applies, and return the tokens and word offsets."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(bounds)
        depths = np.frexp(lengths)[1]
        for depth in np.unique(depths[lengths > 1]).tolist():
            words = np.flatnonzero(depths == depth)
            width = 1 << depth
            merge = (
                self._merge_forest if width <= _MAX_FOREST_WIDTH else self._merge_tree
            )
            batch_size = _FOREST_CELLS // width if width <= _MAX_FOREST_WIDTH else 1
            for batch in np.split(words, range(batch_size, len(words), batch_size)):
                symbol_indices = concat_ranges(bounds[batch], lengths[batch])
                cell_indices = concat_ranges(
                    np.arange(len(batch)) * width, lengths[batch]
                )
                cells = np.full(len(batch) * width, _EMPTY)
                cells[cell_indices] = symbols[symbol_indices]
                symbols[symbol_indices] = merge(cells, depth)[cell_indices]
        is_token = symbols != _EMPTY
        return symbols[is_token], counts_to_offsets(segment_sums(is_token, bounds))

    def _merge_forest(self, cells: np.ndarray, depth: int) -> np.ndarray:
        """Merge a batch of words, one merge per word per step. ``levels[0]`` holds leaves and ``levels[-1]`` roots."""
        mask = (1 << depth) - 1
        indices = np.arange(len(cells))
        next_cell = (indices & ~mask) | ((indices + 1) & mask)
        prev_cell = (indices & ~mask) | ((indices - 1) & mask)

        def compute_leaves(positions: np.ndarray) -> np.ndarray:
            return self._ranks[
                self._pairs.get_indexer(
                    cells[positions] << 32 | cells[next_cell[positions]]
                )
            ] << depth | (positions & mask)

        levels = [compute_leaves(indices)]
        for _ in range(depth):
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        while len(words := np.flatnonzero(levels[-1] < self._no_rank << depth)):
            roots = levels[-1][words]
            left = words << depth | (roots & mask)
            right = next_cell[left]
            cells[left], cells[right] = self._merged[roots >> depth], _EMPTY
            next_cell[left], prev_cell[next_cell[right]] = next_cell[right], left
            nodes = np.concatenate([prev_cell[left], left, right])
            levels[0][nodes] = compute_leaves(nodes)
            for children, parents in zip(levels, levels[1:]):
                min_values = np.minimum(children[nodes], children[nodes ^ 1])
                nodes >>= 1
                parents[nodes] = min_values
        return cells

    def _merge_tree(self, row: np.ndarray, depth: int) -> np.ndarray:
        """Merge a single long word. Node 1 is the root, and node ``n`` has children ``2n`` and ``2n + 1``."""
        cells, width = row.tolist(), 1 << depth
        next_cell = [*range(1, width), 0]
        prev_cell = [width - 1, *range(width - 1)]

        def compute_leaf(position: int) -> int:
            return (
                self._rank_of.get(
                    cells[position] << 32 | cells[next_cell[position]], self._no_rank
                )
                << depth
                | position
            )

        tree = [0] * width + [compute_leaf(position) for position in range(width)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < self._no_rank << depth:
            rank, left = divmod(tree[1], width)
            right = next_cell[left]
            cells[left], cells[right] = int(self._merged[rank]), _EMPTY
            next_cell[left], prev_cell[next_cell[right]] = next_cell[right], left
            for position in (prev_cell[left], left, right):
                node = width + position
                value = compute_leaf(position)
                while node and tree[node] != value:
                    tree[node] = value
                    node, value = node >> 1, min(value, tree[node ^ 1])
        return np.array(cells)
