"""Helpers for arrays of ``(key, value)`` entries parsed from raw records that may contain duplicate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    lit,
    size,
    split,
    struct,
    transform,
    try_element_at,
)

from signalmill.functions.columns import ColumnLike, as_column
from signalmill.functions.text import words


def get_last_value(entries: ColumnLike, key: Column | str) -> Column:
    """Return the value of the last entry with the given key, or null if the key is missing."""
    return try_element_at(
        F.filter(entries, lambda entry: entry["key"] == key), lit(-1)
    )["value"]


def deduplicate_entries(entries: ColumnLike) -> Column:
    """Deduplicate entries by key, keeping the last occurrence."""
    keys = as_column(entries)["key"]
    return F.filter(
        entries,
        lambda entry, i: ~array_contains(
            F.slice(keys, i + 2, size(keys)), entry["key"]
        ),
    )


def parse_field_entries(line: ColumnLike, separator: str = r"\s+") -> Column:
    """Parse ``name 1 2|other 3`` into one entry per field, with the first token as key and the rest as value."""
    fields = transform(split(line, r"\|"), lambda field: words(field, separator))
    return transform(
        F.filter(fields, lambda tokens: size(tokens) > 0),
        lambda tokens: struct(
            tokens[0].alias("key"), F.slice(tokens, 2, size(tokens)).alias("value")
        ),
    )


def parse_colon_entries(block: ColumnLike) -> Column:
    """Parse ``name: value`` lines, splitting on the first colon and at most one following space."""
    pairs = transform(split(block, "\n"), lambda line: split(line, ": ?", 2))
    return transform(
        F.filter(pairs, lambda pair: size(pair) == 2),
        lambda pair: struct(pair[0].alias("key"), pair[1].alias("value")),
    )
