"""MinHash document fingerprints and near-duplicate grouping with LSH banding."""

from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    lit,
    octet_length,
    sequence,
    substring,
    zip_with,
)

from signalmill.functions.columns import ColumnLike, quoted
from signalmill.llm.batches import (
    to_binary_array,
    offsets_to_segment_ids,
    whole_text,
    with_kernel_columns,
)
from signalmill.llm.linking import link_documents
from signalmill.llm.words import mix64, hash_shingles

SLOT_TYPE = np.dtype(">u4")


def compute_minhashes(
    shingle_hashes: np.ndarray, offsets: np.ndarray, permutations: int
) -> np.ndarray:
    """Return each text's minimum shingle hash under each permutation ``(a * x + b) mod 2 ** 32``, with random odd ``a``.

    The permutations are deterministic, so signatures are comparable across runs. The signature of an empty shingle
    set has all bits set.
    """
    multipliers, increments = (
        (mix64(np.arange(2 * permutations)) >> 32).astype(np.uint32).reshape(-1, 2).T
    )
    values = (mix64(shingle_hashes) >> 32).astype(np.uint32)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    signatures = np.full(
        (len(offsets) - 1, permutations), np.iinfo(np.uint32).max, np.uint32
    )
    permuted = np.empty_like(values)
    starts = offsets[non_empty_rows]
    for slot, (multiplier, increment) in enumerate(zip(multipliers | 1, increments)):
        np.multiply(values, multiplier, out=permuted)
        permuted += increment
        signatures[non_empty_rows, slot] = np.minimum.reduceat(permuted, starts)
    return signatures


def compute_band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each band of ``rows_per_band`` consecutive signature slots to a 64-bit key, seeded by the band index."""
    bands = signatures.reshape(len(signatures), -1, rows_per_band)
    keys = mix64(np.arange(bands.shape[1]))
    for row in range(rows_per_band):
        keys = mix64(keys ^ bands[:, :, row])
    return keys.view(np.int64)


@dataclass(frozen=True)
class StandardBanding:
    """LSH with ``bands`` bands of ``rows`` minhashes each. Two documents are a candidate pair if any band matches."""

    bands: int
    rows: int
    agreeing: ClassVar[int] = 1

    def keys(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the band keys of each shingle set."""
        return compute_band_keys(
            compute_minhashes(shingles, offsets, self.bands * self.rows), self.rows
        )

    def buckets(
        self, keys: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the band keys unchanged as bucket keys, with the row index of each."""
        return keys, offsets_to_segment_ids(offsets)


def with_fingerprints(
    documents: DataFrame,
    permutations: int = 128,
    width: int = 5,
    **text_cols: ColumnLike,
) -> DataFrame:
    """Add the MinHash signature of each text's ``width``-word shingles, as a binary column of 32-bit slots.

    ``text_cols`` maps output column names to input columns and defaults to ``fingerprint="text"``. Existing columns
    with those names are replaced. Words are split on ASCII whitespace, with A-Z lowercased, and a text shorter than
    ``width`` words forms a single shingle. Identical texts have identical fingerprints, and all texts that are null
    or have no words share the same one.

    Rows are processed independently, without a shuffle, so duplicate rows are preserved and empty input returns an
    empty DataFrame. Long texts are not truncated and need tens of bytes of memory per input byte.
    """
    text_cols = text_cols or {"fingerprint": "text"}
    output_names = list(text_cols)

    def compute_fingerprints(batch: pa.Array) -> pa.Array:
        signatures = compute_minhashes(
            *hash_shingles(batch, width), permutations
        ).astype(SLOT_TYPE)
        return to_binary_array(
            signatures.ravel(), np.arange(len(batch) + 1) * permutations
        )

    def fingerprint_columns(*batches: pa.Array) -> dict:
        return dict(zip(output_names, map(compute_fingerprints, batches)))

    schema = ", ".join(f"{quoted(name)} binary" for name in output_names)
    return with_kernel_columns(
        documents, fingerprint_columns, schema, *map(whole_text, text_cols.values())
    )


def estimate_jaccard(left: ColumnLike, right: ColumnLike) -> Column:
    """Estimate the Jaccard similarity of two texts as the fraction of matching slots in their fingerprints."""
    slot_size = lit(SLOT_TYPE.itemsize)

    def compute_match_ratio(a: Column, b: Column) -> Column:
        positions = sequence(lit(1), octet_length(a), slot_size)
        matches = F.filter(
            positions,
            lambda pos: substring(a, pos, slot_size) == substring(b, pos, slot_size),
        )
        return array_size(matches) * slot_size / octet_length(b)

    return zip_with(array(left), array(right), compute_match_ratio)[0]


def group_by_fingerprint(
    documents: DataFrame,
    threshold: float = 0.75,
    bands: int = 32,
    rows: int = 4,
    width: int = 5,
) -> DataFrame:
    """Assign each ``doc_id`` a ``group_id`` by joining on LSH bands and verifying candidates on full shingle sets.

    The group id is the smallest id in the connected component formed by pairs with a Jaccard similarity of at least
    ``threshold``. A pair with similarity ``s`` shares no band with probability ``(1 - s ** rows) ** bands``, which
    is 5 in a million at the threshold with the defaults. A text with no words forms a singleton group. Rows with a
    null id are dropped, and a duplicated id uses its text with the most shingles. Other columns are ignored, and
    empty input returns an empty DataFrame.
    """
    components = link_documents(
        documents, width, threshold, StandardBanding(bands, rows)
    )
    return components.select("doc_id", col("component_id").alias("group_id"))
