"""Tokenization, text cleaning and phrase detection. No expression truncates its input text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_remove,
    array_size,
    array_union,
    concat,
    concat_ws,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    trim,
    zip_with,
)

from signalmill.functions.columns import ColumnLike, as_column
from signalmill.functions.numeric import safe_divide

# Words that are too frequent to be informative.
STOP_WORDS = ("the", "and", "it", "is", "of", "to", "for", "this", "in", "with")

# Noise in user-generated text, in removal order: HTML line breaks, emoticon codes, URL escapes.
NOISE_PATTERNS = ("<br>", "/:[a-z]+", "%[0-9A-Z]+")

# Matches two capitalized words not adjacent to another letter or digit. Java's lookbehind only operates on full
# code points if the pattern contains a character above U+FFFF, so one such letter is included explicitly.
_PHRASE_PATTERN = "(?<![\\p{L}\\p{Nd}\U00020000])([A-Z][a-z]{1,39}) ([A-Z][a-z]{1,39})(?![\\p{L}\\p{Nd}])"


def normalize_whitespace(text: ColumnLike) -> Column:
    """Trim ASCII whitespace and collapse each run of it to a single space."""
    return trim(regexp_replace(text, r"\s{2,}|[\t-\r]", " "))


def words(text: ColumnLike, separator: str = r"\s+") -> Column:
    """Split text on the ``separator`` regex (ASCII whitespace by default), dropping empty tokens."""
    return array_remove(split(text, separator), "")


def has_more_words(text: ColumnLike, count: int) -> Column:
    """Check whether the text has more than ``count`` words."""
    return as_column(text).rlike(rf"\A\s*+(\S++\s++){{{count}}}\S")


def tokenize(text: ColumnLike) -> Column:
    """Extract lowercase tokens of two or more Unicode letters or digits, in order."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{Nd}]{2,}"), 0)


def tokenize_ascii(text: ColumnLike) -> Column:
    """Extract lowercase tokens of two or more ASCII letters or digits, in order."""
    # Strip non-ASCII characters first because some, such as the Kelvin sign, lowercase to ASCII letters.
    return regexp_extract_all(
        lower(regexp_replace(text, r"\P{ASCII}+", " ")), lit("[a-z0-9]{2,}"), 0
    )


def remove_stop_words(
    tokens: ColumnLike, stop_words: Sequence[str] = STOP_WORDS
) -> Column:
    """Remove stop words from a token array, preserving order and duplicates."""
    return F.filter(tokens, lambda token: ~token.isin(*stop_words))


def strip_noise(text: ColumnLike, patterns: Sequence[str] = NOISE_PATTERNS) -> Column:
    """Apply the patterns in order, replacing each match with a space."""
    for pattern in patterns:
        text = regexp_replace(text, pattern, " ")
    return as_column(text)


def bigrams(tokens: ColumnLike) -> Column:
    """Return each pair of consecutive tokens, joined by a space."""
    count = greatest(array_size(tokens) - 1, lit(0))
    return zip_with(
        F.slice(tokens, 1, count),
        F.slice(tokens, 2, count),
        lambda a, b: concat_ws(" ", a, b),
    )


def extract_phrases(text: ColumnLike) -> Column:
    """Extract non-overlapping capitalized two-word phrases, from left to right."""
    return regexp_extract_all(normalize_whitespace(text), lit(_PHRASE_PATTERN), 0)


def join_phrases(text: ColumnLike) -> Column:
    """Normalize whitespace and join each capitalized two-word phrase into one token with an underscore."""
    return regexp_replace(normalize_whitespace(text), _PHRASE_PATTERN, "$1_$2")


def wrap_tag(value: ColumnLike) -> Column:
    """Format a value as a ``<tag>`` token, which cannot collide with a word token."""
    return concat(lit("<"), as_column(value).cast("string"), lit(">"))


def unwrap_tag(token: ColumnLike) -> Column:
    """Extract the value from a ``<tag>`` token, or return null for any other token."""
    return nullif(regexp_extract(token, r"\A<(.+)>\z", 1), lit(""))


def jaccard(left: ColumnLike, right: ColumnLike) -> Column:
    """Compute the Jaccard similarity of the distinct tokens in two arrays."""
    return safe_divide(
        array_size(array_intersect(left, right)), array_size(array_union(left, right))
    )
