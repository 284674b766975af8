"""Whitespace tokenisation of text batches and 64-bit hashing of word spans."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from signalmill.llm.batches import (
    counts_to_offsets,
    flatten_bytes,
    concat_ranges,
    find_runs,
    segment_sums,
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a deterministic pseudorandom permutation of the 64-bit integers."""
    mixed = values.astype(np.uint64) + np.uint64(_GOLDEN_GAMMA)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> 31)


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word from its length and all of its bytes, read in 8-byte blocks."""
    blocks = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    lengths = ends - starts
    hashes = mix64(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_word_idx = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, n_extra_blocks)
    block_starts = concat_ranges(starts[long_word_idx] + 8, n_extra_blocks, step=8)
    bytes_left = ends[word_idx] - block_starts
    np.add.at(
        hashes,
        word_idx,
        mix64(
            (blocks[block_starts] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)])
            ^ mix64(bytes_left)
        ),
    )
    return mix64(hashes)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, split on ASCII whitespace and indexed consecutively across the batch."""

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words. Word ``w`` is ``data[starts[w]:ends[w]]``; text ``t`` starts at word ``bounds[t]``."""
        data, byte_offsets = flatten_bytes(texts)
        starts, ends = find_runs(
            (data != 0x20) & ((data < 0x09) | (data > 0x0D)), byte_offsets
        )
        return cls(
            data, byte_offsets, starts, ends, np.searchsorted(starts, byte_offsets)
        )

    def __len__(self) -> int:
        return len(self.starts)


class SpanHasher:
    """Compute position-independent hashes of word spans."""

    def __init__(self, words: Words):
        self._hashes = _hash_words(words.data, words.starts, words.ends)
        terms = self._hashes * np.full(len(words), _GOLDEN_GAMMA, np.uint64).cumprod()
        self._totals = np.concatenate([np.zeros(1, np.uint64), terms.cumsum()])
        self._rewind = np.full(
            len(words) + 1, pow(_GOLDEN_GAMMA, -1, 2**64), np.uint64
        ).cumprod()

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the polynomial rolling hash of each word range ``[start, end)``, in constant time per range.

        Intended for short windows. Certain regular patterns collide in spans of about a thousand words or more.
        """
        return (
            (self._totals[ends] - self._totals[starts]) * self._rewind[starts]
        ).view(np.int64)

    def of_units(self, offsets: np.ndarray) -> np.ndarray:
        """Hash consecutive spans of any length by summing their word hashes, each mixed with its position in the span."""
        positions = np.arange(len(self._hashes)) - np.repeat(
            offsets[:-1], np.diff(offsets)
        )
        return segment_sums(
            mix64(self._hashes + positions.astype(np.uint64)).view(np.int64), offsets
        )


def window_starts(
    word_offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of every ``window_size``-word window that fits within one text, and per-text offsets."""
    counts = np.maximum(np.diff(word_offsets) - window_size + 1, 0)
    return concat_ranges(word_offsets[:-1], counts), counts_to_offsets(counts)


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``shingle_size``-word shingles after ASCII lowercasing, and per-text offsets.

    A shorter text produces a single shingle of all its words, and a text with no words produces none.
    """
    words = Words.of(pc.ascii_lower(texts))
    n_words = np.diff(words.bounds)
    counts = np.maximum(n_words - shingle_size + 1, n_words > 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    return SpanHasher(words).between(
        starts, starts + np.repeat(np.minimum(n_words, shingle_size), counts)
    ), counts_to_offsets(counts)


def hash_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the output of :func:`hash_shingles`, sorted and deduplicated within each text."""
    hashes, offsets = hash_shingles(texts, shingle_size)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], counts_to_offsets(
        segment_sums(is_first[:-1], offsets)
    )
