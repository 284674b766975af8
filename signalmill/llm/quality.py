"""Line-level quality filtering: remove non-prose lines, then reject documents that lost too much of their text."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from signalmill.functions.columns import ColumnLike
from signalmill.llm.batches import (
    counts_to_offsets,
    spans_to_mask,
    flatten_lists,
    to_list_array,
    offsets_to_segment_ids,
    segment_sums,
    whole_text,
    with_kernel_columns,
)
from signalmill.llm.words import SpanHasher, Words, mix64, window_starts

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 8
# Line rule categories in priority order. A removed line is attributed to the first one it fails.
LINE_RULES = ("navigation", "boilerplate", "punctuation")

# Patterns are in RE2 syntax.
SENTENCE_END_PATTERN = r"""[.!?…؟।]["'»«”“’)\]]*(\s|$)|[。！？]|[:;]\s*$"""
PUNCTUATION_RUN_PATTERN = r"[#*$%&|<>!?~^=]{2,}"
MENU_SEPARATOR_PATTERN = r"\s[|>»›•·/](\s|$)"
MENU_LINE_PATTERN = (
    r"(?i)^[[:punct:]\s«‹]*(home|menu|search|share|print|next|previous|next page|previous page|back to top|"
    r"read more|skip to (main )?content|log ?in|sign (in|up))[[:punct:]\s»›]*$"
)
BOILERPLATE_PATTERN = (
    r"(?i)uses? cookies|accept (all )?cookies|cookie (policy|settings)|privacy policy|terms of (use|service)|"
    r"enable javascript|javascript is (disabled|required)|subscribe to our|follow us on|add to cart|lorem ipsum"
)

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "lost_chars",
)
_METRICS_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in _COUNT_COLUMNS),
        *(f"n_{rule}_lines long" for rule in LINE_RULES),
    ]
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality filters.

    A non-blank line is removed as

    * **navigation** if it is a single link label, or has two or more menu separators and at most
      ``menu_item_words`` words per item;
    * **boilerplate** if it has at most ``notice_words`` words and is a site notice, or has at least
      ``echo_words`` words and either duplicates an earlier line or consists mostly of consecutive duplicate words;
    * **punctuation** if it has no sentence-ending punctuation, if more than ``max_symbol_share`` of its word
      characters are symbols, or if it has at least two punctuation runs such as ``!!`` and more than
      ``max_mark_runs`` runs per word.

    A document is rejected outright if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent``
    of its words are in 8-grams that repeat within the document. Otherwise it is kept unless the removed lines account
    for more than ``max_lost_share`` of its word characters.
    """

    menu_item_words: int = 3
    notice_words: int = 30
    echo_words: int = 4
    max_symbol_share: float = 0.15
    max_mark_runs: float = 0.2
    min_words: int = 20
    max_repeat_percent: int = 30
    max_lost_share: float = 0.35


def _matches_pattern(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)


def _count_matches(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.count_substring_regex(lines, pattern).to_numpy()


def _count_bytes_per_line(words: Words, byte_mask: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(byte_mask), words.byte_bounds))


def _count_repeated_ngram_words(
    hasher: SpanHasher, word_offsets: np.ndarray
) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text."""
    starts, window_offsets = window_starts(word_offsets, REPEAT_WINDOW_WORDS)
    salts = np.repeat(
        mix64(np.arange(len(word_offsets) - 1)).view(np.int64), np.diff(window_offsets)
    )
    dup_starts = starts[
        pd.Series(
            hasher.between(starts, starts + REPEAT_WINDOW_WORDS) ^ salts
        ).duplicated(keep=False)
    ]
    return segment_sums(
        spans_to_mask(word_offsets[-1], dup_starts, dup_starts + REPEAT_WINDOW_WORDS),
        word_offsets,
    )


def _count_consecutive_duplicates(words: Words, hasher: SpanHasher) -> np.ndarray:
    """Count the words in each line that equal the previous word."""
    word_hashes = hasher.between(np.arange(len(words)), np.arange(len(words)) + 1)
    is_duplicate = np.zeros(len(words) + 1, bool)
    is_duplicate[1:-1] = word_hashes[1:] == word_hashes[:-1]
    is_duplicate[words.bounds] = False
    return segment_sums(is_duplicate[:-1], words.bounds)


def _compute_quality_metrics(texts: pa.Array, rules: QualityRules) -> dict:
    lines, line_offsets = flatten_lists(pc.split_pattern(texts, "\n"))
    words = Words.of(lines)
    hasher = SpanHasher(words)
    n_words = np.diff(words.bounds)
    n_chars = segment_sums(
        words.ends - words.starts, words.bounds
    ) - _count_bytes_per_line(words, words.data & 0xC0 == 0x80)
    n_symbols = _count_bytes_per_line(
        words, np.logical_or.reduce([words.data == symbol for symbol in SYMBOLS])
    )
    line_keys = (
        offsets_to_segment_ids(line_offsets) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    is_dup_line = pd.Index(line_keys).duplicated() & (n_words > 0)

    n_separators = _count_matches(lines, MENU_SEPARATOR_PATTERN)
    n_punct_runs = _count_matches(lines, PUNCTUATION_RUN_PATTERN)
    short_lines = pc.if_else(n_words <= rules.notice_words, lines, "")
    is_menu = (n_separators >= 2) & (
        n_words - n_separators <= rules.menu_item_words * (n_separators + 1)
    )
    is_repetitive = (n_words >= rules.echo_words) & (
        is_dup_line | (2 * _count_consecutive_duplicates(words, hasher) > n_words)
    )
    is_noisy = (n_symbols > rules.max_symbol_share * n_chars) | (
        n_punct_runs > np.maximum(rules.max_mark_runs * n_words, 1)
    )
    failures = {
        "navigation": is_menu | _matches_pattern(short_lines, MENU_LINE_PATTERN),
        "boilerplate": is_repetitive
        | _matches_pattern(short_lines, BOILERPLATE_PATTERN),
        "punctuation": is_noisy | ~_matches_pattern(lines, SENTENCE_END_PATTERN),
    }

    line_metrics = {
        "n_words": n_words,
        "word_chars": n_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": is_dup_line,
    }
    is_removed = np.zeros(len(lines), bool)
    for rule in LINE_RULES:
        line_metrics[f"n_{rule}_lines"] = failures[rule] & (n_words > 0) & ~is_removed
        is_removed |= line_metrics[f"n_{rule}_lines"]
    clean_lines = to_list_array(
        lines.filter(~is_removed),
        counts_to_offsets(segment_sums(~is_removed, line_offsets)),
    )
    return {
        name: segment_sums(values, line_offsets)
        for name, values in line_metrics.items()
    } | {
        "n_repeat_words": _count_repeated_ngram_words(
            hasher, words.bounds[line_offsets]
        ),
        "lost_chars": segment_sums(n_chars * is_removed, line_offsets),
        "clean_text": pc.binary_join(clean_lines, pa.scalar("\n", lines.type)),
    }


def clean_documents(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    text: ColumnLike = "text",
) -> DataFrame:
    """Add ``clean_text`` (the full text with failing lines removed), a ``kept`` flag and quality metrics.

    Words are split on ASCII whitespace and lines on line feeds. The metrics describe the original text: ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier one), ``n_repeat_words``,
    the number of lines removed per rule, ``lost_chars`` (word characters in the removed lines), and ``base_failed``
    for a document that is rejected outright. Existing columns with these names are overwritten.

    Rows are processed independently, without a shuffle: duplicate rows are preserved and other columns can have any
    type. A null text is treated as empty, has no words and is rejected. A text with no failing lines is unchanged,
    and empty input produces empty output. Very long texts need tens of bytes of memory per input byte. Unwrap
    hard-wrapped prose first, because its lines often lack sentence-ending punctuation.
    """
    metrics_df = with_kernel_columns(
        documents,
        lambda texts: _compute_quality_metrics(texts, rules),
        f"{_METRICS_SCHEMA}, clean_text string",
        whole_text(text),
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    within_loss_limit = col("lost_chars") <= rules.max_lost_share * col("word_chars")
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_loss_limit}
    )
