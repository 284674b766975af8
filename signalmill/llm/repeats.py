"""Substring deduplication by hashing lines or paragraphs, keeping only the first occurrence.

Units (lines or paragraphs) are normalised, hashed and grouped across the corpus. A passage pasted into the middle
of a line does not match any whole unit, so a second pass applies the same grouping to sliding windows of words.
Only candidate windows are hashed: identical windows share the same minimum-hash half-window, their *anchor* (a
minimizer), and anchors are grouped together with the units in the first pass.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lit, struct, when, xxhash64

from signalmill.functions.columns import alias_columns
from signalmill.llm.batches import (
    to_binary_array,
    counts_to_offsets,
    spans_to_mask,
    flatten_lists,
    map_batches,
    to_list_array,
    offsets_to_segment_ids,
    temp_column_name,
    find_runs,
    segment_sums,
    select_versioned_texts,
    whole_text,
    with_kernel_columns,
)
from signalmill.llm.words import SpanHasher, Words, window_starts
from signalmill.operators.skew import filter_groups
from signalmill.runtime import ensure_parallelism
from signalmill.sources.storage import materialize, scratch_tables

# Minimum number of line feeds between two words that marks a unit boundary.
NEWLINES_PER_UNIT = {"line": 1, "paragraph": 2}
_DOCUMENT_KEYS = ["doc_id", "version"]
# A span is the word range ``[first, end)`` within a document. ``whole`` distinguishes whole units from partial spans.
_SPAN_SCHEMA = (
    "doc_id long, version long, first int, end int, digest long, whole boolean"
)
_REMOVED_SPANS_TYPE = "array<struct<start: long, end: long, found_by: string>>"


def _build_span_rows(
    doc_ids: pa.Array,
    versions: pa.Array,
    words: Words,
    unit_spans: tuple,
    partial_spans: tuple,
) -> dict:
    """Build span rows from ``(starts, ends, hashes)`` tuples whose word indices are relative to the batch."""
    starts, ends, hashes = map(np.concatenate, zip(unit_spans, partial_spans))
    text_idx = offsets_to_segment_ids(words.bounds)[starts]
    return {
        "doc_id": doc_ids.take(text_idx),
        "version": versions.take(text_idx),
        "first": starts - words.bounds[text_idx],
        "end": ends - words.bounds[text_idx],
        "digest": hashes,
        "whole": np.arange(len(starts)) < len(unit_spans[0]),
    }


def _flatten_spans(span_lists: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Flatten per-text span lists into start and end word indices relative to the batch."""
    spans, span_offsets = flatten_lists(span_lists)
    base = words.bounds[offsets_to_segment_ids(span_offsets)]
    return spans.field("first").to_numpy() + base, spans.field("end").to_numpy() + base


def _find_unit_boundaries(words: Words, min_newlines: int) -> np.ndarray:
    newlines_before = np.bincount(
        np.searchsorted(words.starts, np.flatnonzero(words.data == 0x0A))
    )
    return np.union1d(np.flatnonzero(newlines_before >= min_newlines), words.bounds)


def _find_anchor_spans(
    words: Words, hasher: SpanHasher, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the spans of consecutive windows that share an anchor, along with each anchor's hash."""
    ngram_size = (window_size + 1) // 2
    ngram_starts = np.arange(max(len(words) - ngram_size + 1, 0))
    rolling_min = ngram_hashes = hasher.between(ngram_starts, ngram_starts + ngram_size)
    n_covered = 1
    while step := min(n_covered, window_size - ngram_size + 1 - n_covered):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        n_covered = n_covered + step
    windows, _ = window_starts(words.bounds, window_size)
    anchors = rolling_min[windows]
    # Also end a span when its anchor slides out of the window, so two identical windows never share a span.
    is_boundary = np.ones(len(windows) + 1, bool)
    is_boundary[1:-1] = (
        (np.diff(windows) > 1)
        | (anchors[1:] != anchors[:-1])
        | (ngram_hashes[windows] == anchors)[:-1]
    )
    return (
        windows[is_boundary[:-1]],
        windows[is_boundary[1:]] + window_size,
        ~anchors[is_boundary[:-1]],
    )


def _hash_units_and_anchors(
    texts: DataFrame, min_newlines: int, window_size: int | None
) -> DataFrame:
    def hash_batch(doc_ids: pa.Array, versions: pa.Array, batch: pa.Array) -> dict:
        words = Words.of(pc.utf8_lower(batch))
        hasher = SpanHasher(words)
        unit_offsets = _find_unit_boundaries(words, min_newlines)
        anchor_spans = (
            _find_anchor_spans(words, hasher, window_size)
            if window_size
            else np.zeros((3, 0), np.int64)
        )
        return _build_span_rows(
            doc_ids,
            versions,
            words,
            (unit_offsets[:-1], unit_offsets[1:], hasher.of_units(unit_offsets)),
            anchor_spans,
        )

    return map_batches(texts, hash_batch, _SPAN_SCHEMA)


def _hash_runs_and_windows(
    candidates_df: DataFrame, min_words: int, window_size: int
) -> DataFrame:
    """Return runs of duplicate units long enough to remove, plus hashed candidate windows not contained in them."""

    def hash_batch(
        doc_ids: pa.Array,
        versions: pa.Array,
        batch: pa.Array,
        duplicate_units: pa.Array,
        candidate_spans: pa.Array,
    ) -> dict:
        words = Words.of(pc.utf8_lower(batch))
        starts, ends = find_runs(
            spans_to_mask(len(words), *_flatten_spans(duplicate_units, words)),
            words.bounds,
        )
        starts, ends = (
            starts[ends - starts >= min_words],
            ends[ends - starts >= min_words],
        )
        is_covered = spans_to_mask(
            len(words), starts, np.maximum(starts, ends - window_size + 1)
        )
        candidate_starts, candidate_ends = _flatten_spans(candidate_spans, words)
        windows = np.flatnonzero(
            spans_to_mask(
                len(words), candidate_starts, candidate_ends - window_size + 1
            )
            & ~is_covered
        )
        window_spans = (
            windows,
            windows + window_size,
            SpanHasher(words).between(windows, windows + window_size),
        )
        return _build_span_rows(
            doc_ids,
            versions,
            words,
            (starts, ends, np.zeros_like(starts)),
            window_spans,
        )

    return map_batches(candidates_df, hash_batch, _SPAN_SCHEMA)


def _find_duplicate_spans(spans_df: DataFrame) -> DataFrame:
    """Return spans whose hash occurs more than once, flagging all but the first occurrence as ``later``."""
    sort_key = struct(*_DOCUMENT_KEYS, "first")
    duplicates_df = filter_groups(
        spans_df,
        ["digest"],
        col("copies") > 1,
        copies=count("*"),
        earliest=F.min(sort_key),
    )
    return duplicates_df.select(
        *_DOCUMENT_KEYS,
        "first",
        "end",
        "whole",
        (sort_key > col("earliest")).alias("later"),
    )


def _collect_spans(condition: Column) -> Column:
    return collect_list(when(condition, struct("first", "end", "whole")))


def _join_document_results(
    documents: DataFrame, results_df: DataFrame, output_col: str, how: str
) -> DataFrame:
    """Join per-document results on id and text hash, packed into one struct to avoid column name collisions."""
    doc_id_col = temp_column_name()
    version_col = temp_column_name()
    result_struct = struct(*results_df.drop(*_DOCUMENT_KEYS).columns)
    renamed_df = results_df.select(
        *alias_columns(
            **{doc_id_col: "doc_id", version_col: "version", output_col: result_struct}
        )
    )
    join_condition = col("doc_id").cast("long").eqNullSafe(col(doc_id_col)) & (
        xxhash64(whole_text()) == col(version_col)
    )
    return documents.join(renamed_df, join_condition, how).drop(doc_id_col, version_col)


def _find_spans_to_remove(
    texts: DataFrame, min_newlines: int, min_words: int, window_size: int | None
) -> DataFrame:
    """Return the spans to remove from each affected document. Spans may overlap."""
    is_unit, is_later = col("whole"), col("later")
    with scratch_tables(texts.sparkSession) as store:
        duplicates_df = _find_duplicate_spans(
            store(_hash_units_and_anchors(texts, min_newlines, window_size))
        ).filter(is_later | ~is_unit)
        doc_spans_df = store(
            duplicates_df.groupBy(*_DOCUMENT_KEYS).agg(
                *alias_columns(
                    repeated=_collect_spans(is_unit), suspect=_collect_spans(~is_unit)
                )
            )
        )
        candidates_df = _join_document_results(
            texts, doc_spans_df, "found", "inner"
        ).select(*texts.columns, "found.*")
        spans_df = store(
            _hash_runs_and_windows(candidates_df, min_words, window_size or 1)
        )
        removals_df = (
            _find_duplicate_spans(spans_df.filter(~is_unit))
            .filter(is_later)
            .unionByName(spans_df.filter(is_unit), True)
        )
        return materialize(
            removals_df.groupBy(*_DOCUMENT_KEYS).agg(
                _collect_spans(lit(True)).alias("cuts")
            )
        )


def _remove_spans(texts: pa.Array, cuts: pa.Array) -> dict:
    """Delete each run of words and the whitespace on one side of it, keeping the side with more line feeds."""
    words = Words.of(texts)
    cut_starts, cut_ends = _flatten_spans(cuts, words)
    starts, ends = find_runs(
        spans_to_mask(len(words), cut_starts, cut_ends), words.bounds
    )
    run_idx = np.searchsorted(ends, cut_starts)
    is_unit = cuts.flatten().field("whole").to_numpy(zero_copy_only=False)
    by_unit, by_window = (
        np.bincount(run_idx[mask], minlength=len(starts)) > 0
        for mask in (is_unit, ~is_unit)
    )
    found_by = np.where(
        by_unit & by_window, "both", np.where(by_unit, "unit", "window")
    )
    text_idx = np.searchsorted(words.bounds, starts, side="right") - 1
    at_start = starts == words.bounds[text_idx]
    at_end = ends == words.bounds[text_idx + 1]
    outer_start = np.where(
        at_start, words.byte_bounds[text_idx], words.ends[starts - 1]
    )
    outer_end = np.where(
        at_end, words.byte_bounds[text_idx + 1], words.starts.take(ends, mode="clip")
    )
    edges = np.array(
        [outer_start, words.starts[starts], words.ends[ends - 1], outer_end]
    )
    newlines_before, _, newlines_after = np.diff(
        np.searchsorted(np.flatnonzero(words.data == 0x0A), edges), axis=0
    )
    strip_leading = at_end | (~at_start & (newlines_after > newlines_before))
    byte_spans = np.array(
        [
            np.where(strip_leading, edges[0], edges[1]),
            np.where(strip_leading & ~at_start, edges[2], edges[3]),
        ]
    )

    span_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    lengths = np.diff(words.byte_bounds) - segment_sums(
        byte_spans[1] - byte_spans[0], span_offsets
    )
    segment_lengths = np.diff(byte_spans.T.ravel(), prepend=0, append=len(words.data))
    remaining_bytes = words.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    byte_positions = np.array([words.byte_bounds[text_idx], *byte_spans])
    text_start, char_start, char_end = byte_positions - np.searchsorted(
        np.flatnonzero(words.data & 0xC0 == 0x80), byte_positions
    )
    removed_spans = pa.StructArray.from_arrays(
        [char_start - text_start, char_end - text_start, found_by],
        ["start", "end", "found_by"],
    )
    return {
        "text": to_binary_array(remaining_bytes, counts_to_offsets(lengths)),
        "removed": to_list_array(removed_spans, span_offsets),
        "removed_words": segment_sums(ends - starts, span_offsets),
    }


def remove_duplicate_spans(
    documents: DataFrame,
    unit: str = "line",
    min_words: int = 50,
    passage_words: int | None = 50,
) -> DataFrame:
    """Remove spans of ``text`` that occur earlier in the corpus, and add ``removed`` and ``removed_words`` columns.

    Texts are compared word by word, ignoring case and whitespace. Occurrences are ordered by ``doc_id``, then by
    position in the document. Two kinds of span are removed:

    * consecutive units (``"line"`` or ``"paragraph"``) that each occur earlier and total at least ``min_words``
      words. A value of 1 removes every duplicate unit; the default keeps headings, greetings and other short lines.
    * any other window of ``passage_words`` words that occurs earlier, regardless of unit boundaries. A window
      inside a span of the first kind does not count as an occurrence. Pass ``None`` to disable window matching.

    ``removed`` lists ``start`` and ``end`` as code point offsets into the original text. Deleting these spans gives
    the new text, which may be empty. A span's ``found_by`` is ``unit``, ``window`` or ``both``. All rows and columns
    are preserved, except that existing columns with the output names are overwritten. Null and empty texts are
    unchanged, and empty input produces empty output. Null ids sort first. Rows with the same id and text are treated
    as one document and get the same result; different texts with the same id are ordered by hash. Very long texts
    need tens of bytes of memory per input byte.

    Hashes are aggregated before the shuffle and joined back with a salted join, so very common units do not cause skew.
    """
    if unit not in NEWLINES_PER_UNIT:
        raise ValueError(f"unit must be one of {', '.join(NEWLINES_PER_UNIT)}")
    removals_df = _find_spans_to_remove(
        ensure_parallelism(select_versioned_texts(documents)),
        NEWLINES_PER_UNIT[unit],
        min_words,
        passage_words,
    )
    removals_col = temp_column_name()
    original_col = temp_column_name()
    df = _join_document_results(
        documents, removals_df, removals_col, "left"
    ).withColumn(original_col, col("text").cast("string"))
    has_removals = col(removals_col).isNotNull()
    inputs = (
        whole_text(when(has_removals, col(original_col))),
        col(removals_col)["cuts"],
    )
    df = with_kernel_columns(
        df,
        _remove_spans,
        f"text string, removed {_REMOVED_SPANS_TYPE}, removed_words long",
        *inputs,
    )
    return df.withColumn(
        "text", when(has_removals, col("text")).otherwise(col(original_col))
    ).drop(removals_col, original_col)
