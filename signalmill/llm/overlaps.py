"""Exact intersection sizes between the shingle sets of one tile, and union-find for their connected components."""

from collections.abc import Iterator

import numpy as np

from signalmill.llm.batches import (
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

# Shingles found in more than this fraction of a tile's sets are cheaper to count by matrix product than pairwise.
_DENSITY_THRESHOLD = 1 / 24
_PROBE_BATCH_SIZE = 128


def compute_intersection_sizes(
    codes: np.ndarray, offsets: np.ndarray, probes: np.ndarray, targets: np.ndarray
) -> Iterator[tuple]:
    """Yield each batch of probe sets together with its intersection sizes against every target set.

    The sets are concatenated in ``codes`` and delimited by ``offsets``. Each consists of distinct small integers.
    """
    set_ids = offsets_to_segment_ids(offsets)
    frequencies = np.bincount(codes)
    is_frequent = frequencies > max(_DENSITY_THRESHOLD * (len(offsets) - 1), 1)
    dense = np.zeros(
        (len(offsets) - 1, is_frequent.sum()),
        np.float32 if len(frequencies) < 2**24 else np.float64,
    )
    dense[
        set_ids[is_frequent[codes]],
        (is_frequent.cumsum() - 1)[codes[is_frequent[codes]]],
    ] = 1
    dense_targets = dense[targets].T

    def get_rare_members(sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.diff(offsets)[sets]
        members = codes[concat_ranges(offsets[sets], sizes)]
        is_rare = ~is_frequent[members]
        return (
            offsets_to_segment_ids(counts_to_offsets(sizes))[is_rare],
            members[is_rare],
        )

    target_idx, target_codes = get_rare_members(targets)
    postings = target_idx[target_codes.argsort()]
    counts = np.bincount(target_codes, minlength=len(frequencies))
    starts = counts_to_offsets(counts)
    for batch in np.split(
        probes, range(_PROBE_BATCH_SIZE, len(probes), _PROBE_BATCH_SIZE)
    ):
        probe_idx, probe_codes = get_rare_members(batch)
        flat_idx = (
            np.repeat(probe_idx * len(targets), counts[probe_codes])
            + postings[concat_ranges(starts[probe_codes], counts[probe_codes])]
        )
        intersection_sizes = (dense[batch] @ dense_targets).astype(np.int64)
        np.add.at(intersection_sizes.reshape(-1), flat_idx, 1)
        yield batch, intersection_sizes


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each ``left`` node with its ``right`` node and return every node's root, the smallest in its component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
