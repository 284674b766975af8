"""Helpers for naming and referencing columns, and for building literals from fitted values."""

import json
import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, from_json, lit, transform

type ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column, passing Column inputs through unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(**columns: ColumnLike) -> list[Column]:
    """Alias each expression with its keyword name, for use in ``select`` and ``agg``."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def bind_once(value: ColumnLike, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass the result to ``func``.

    Spark inlines expressions into the lambdas of higher-order functions, which would evaluate them once per element.
    """
    return transform(array(value), lambda x: func(x))[0]


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal of the given element type in a single call, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def to_sql_double(value: float | None) -> str:
    """Format a double as a SQL expression without losing precision."""
    return "double(null)" if value is None else f"double('{float(value)!r}')"


def column_names(labels: Iterable[str], taken: Iterable[str] = ()) -> dict[str, str]:
    """Map data labels to sanitized column names that are case-insensitively unique and not in ``taken``."""
    used_names = {name.lower() for name in taken}
    names = {}
    for label in labels:
        name = re.sub(r"\W", "_", label) or "_"
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        names[label] = name
    return names
