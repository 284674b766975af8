"""Fragment splitting and caching, so that a task tokenizes each distinct word once instead of at every occurrence."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from signalmill.llm.batches import to_binary_array

# Larger slices contain more repeated words, so they need fewer cache lookups per byte.
TOKENISER_SLICE_BYTES = 4 * 2**20
CACHE_BYTES = 96 * 2**20
_CACHE_ENTRY_BYTES = 140


def split_into_fragments(
    data: np.ndarray, offsets: np.ndarray, split_points: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split concatenated texts at the given byte positions. Return the fragments and each text's offset into them."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_points] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class FragmentCache:
    """Memoizes an expensive function of text fragments. Cleared when its estimated size exceeds ``CACHE_BYTES``."""

    def __init__(self, result_type: pa.DataType):
        self._result_type = result_type
        self._known: dict[bytes, object] = {}
        self._bytes = 0

    def apply(
        self, compute: Callable[[list[str]], list], fragments: pa.Array
    ) -> pa.Array:
        """Return the result for each fragment, calling ``compute`` only on the distinct cache misses."""
        if self._bytes > CACHE_BYTES:
            self._known, self._bytes = {}, 0
        encoded = fragments.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        results = np.fromiter(map(self._known.get, distinct), object, len(distinct))
        is_miss = np.equal(results, None)
        if is_miss.any():
            uncached = distinct[is_miss]
            results[is_miss] = np.array(
                compute(list(map(bytes.decode, uncached))), object
            )
            self._known.update(zip(uncached, results[is_miss]))
            self._bytes += _CACHE_ENTRY_BYTES * len(uncached) + 3 * sum(
                map(len, uncached)
            )
        return pa.array(results, self._result_type).take(encoded.indices)
