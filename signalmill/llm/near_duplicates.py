"""Near-duplicate removal using MinHash LSH with tensored banding.

Standard banding computes separate minhashes for every hash table. Here each document gets a small set of half-keys,
and every pair of them forms a table key: 32 half-keys of 3 minhashes give 496 tables of 6, using 96 minhashes
instead of 2,976. Table keys are built only where they are more selective than their half-keys, so none are built for
documents with no candidates, fully resolved components, or large clusters that share most of their half-keys.
"""

from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from signalmill.llm.batches import (
    offsets_to_segment_ids,
    temp_column_name,
    concat_ranges,
    whole_text,
)
from signalmill.llm.fingerprints import compute_band_keys, compute_minhashes
from signalmill.llm.linking import link_documents
from signalmill.llm.words import mix64
from signalmill.operators.ordered import top_k


@dataclass(frozen=True)
class TensoredBanding:
    """LSH banding with ``half_keys`` keys of ``rows`` minhashes each. Documents sharing any two keys are candidates."""

    half_keys: int = 32
    rows: int = 3
    agreeing: ClassVar[int] = 2

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that a pair shares no bucket: by default 6e-7 at similarity 0.75 and 4e-9 at 0.8."""
        match_prob = similarity**self.rows
        return (1 - match_prob) ** self.half_keys + self.half_keys * match_prob * (
            1 - match_prob
        ) ** (self.half_keys - 1)

    def keys(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute the half-keys of each shingle set."""
        return compute_band_keys(
            compute_minhashes(shingles, bounds, self.half_keys * self.rows), self.rows
        )

    def buckets(
        self, keys: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the table key for every pair of half-keys in each sorted list, and the index of its source list."""
        doc_indices = offsets_to_segment_ids(bounds)
        num_preceding = np.arange(len(keys)) - bounds[doc_indices]
        first_keys = mix64(keys)[concat_ranges(bounds[doc_indices], num_preceding)]
        second_keys = np.repeat(keys, num_preceding)
        return first_keys.view(np.int64) ^ second_keys, np.repeat(
            doc_indices, num_preceding
        )


def find_near_duplicate_groups(
    documents: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    banding: TensoredBanding = TensoredBanding(),
) -> DataFrame:
    """Group near-duplicate documents, returning ``n_shingles``, ``component_id`` and ``kept`` for each ``doc_id``.

    ``component_id`` is the minimum id in the group, and ``kept`` is true for the document with that id.

    Each document is represented by its set of ``width``-word shingles, after lowercasing A-Z and splitting on ASCII
    whitespace; a shorter text is a single shingle. Candidates are linked if the Jaccard similarity of their full sets
    is at least ``threshold``, and groups are the resulting connected components. Bucket and group sizes are not
    capped; see :mod:`signalmill.llm.linking`.

    Text that is null or contains no words has no shingles and is never linked. Rows with a null id cannot be
    identified and are dropped. An id with multiple rows gets one result, based on the text with the most shingles.
    Other columns are ignored, and empty input gives an empty result. Even a very long text is loaded in full, and
    needs tens of bytes of memory per input byte.
    """
    components = link_documents(documents, width, threshold, banding)
    return components.drop("version").withColumn(
        "kept", col("doc_id") == col("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    banding: TensoredBanding = TensoredBanding(),
) -> DataFrame:
    """Return one row, with all its columns, for each document kept by :func:`find_near_duplicate_groups`.

    Ties between rows with the same id and text are broken by a hash of their other columns. All rows with a null id
    are retained.
    """
    components = link_documents(documents, width, threshold, banding)
    id_col = temp_column_name()
    version_col = temp_column_name()
    rank_col = temp_column_name()
    representatives = (
        components.filter(col("doc_id") == col("component_id"))
        .select("doc_id", "version")
        .toDF(id_col, version_col)
    )
    with_join_keys = documents.withColumns(
        {id_col: col("doc_id").cast("long"), version_col: xxhash64(whole_text())}
    )
    matched = with_join_keys.withColumn(
        rank_col, xxhash64(struct("*").cast("string"))
    ).join(representatives, [id_col, version_col], "semi")
    deduplicated = top_k(matched, [id_col, version_col], [rank_col], 1, rank_col).drop(
        id_col, version_col, rank_col
    )
    return deduplicated.union(documents.filter(col("doc_id").isNull()))
