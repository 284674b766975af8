"""Arithmetic, binning and link functions."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    covar_pop,
    exp,
    floor,
    get,
    isnan,
    lit,
    log,
    log1p,
    sqrt,
    stddev_pop,
    transform,
    try_divide,
    when,
    zip_with,
)

from signalmill.functions.columns import ColumnLike, as_column, bind_once


def finite_or_null(value: ColumnLike) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    # Spark orders NaN above infinity, so one comparison excludes all three.
    return when(F.abs(value) < math.inf, as_column(value))


def non_negative_or_null(value: ColumnLike) -> Column:
    """Return the value if it is finite and non-negative, otherwise null."""
    value = as_column(value)
    return when((value >= 0) & (value < math.inf), value)


def fill_null(value: ColumnLike, default: object) -> Column:
    """Replace null with the constant ``default``."""
    return coalesce(value, lit(default))


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def total(terms: Iterable[ColumnLike]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(add, map(as_column, terms), lit(0))


def int_div(value: ColumnLike, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", as_column(value), lit(divisor))


def safe_divide(
    numerator: ColumnLike, denominator: ColumnLike, default: float | None = None
) -> Column:
    """Divide two columns, returning ``default`` if the denominator is zero or either operand is null."""
    quotient = try_divide(numerator, denominator)
    return quotient if default is None else fill_null(quotient, float(default))


def smoothed_ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Compute ``numerator / (denominator + 1)``, a ratio of counts that is defined even for a zero denominator."""
    return safe_divide(numerator, as_column(denominator) + 1)


def clip(
    value: ColumnLike, lower: Column | float | None, upper: Column | float | None
) -> Column:
    """Clip a value to ``[lower, upper]``. Null values stay null and null bounds are ignored."""
    value = as_column(value)
    lower = lit(lower)
    upper = lit(upper)
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def logit(probability: ColumnLike) -> Column:
    """Convert a probability to log-odds, returning null for 0 and 1."""
    probability = as_column(probability)
    return log(try_divide(probability, 1 - probability))


def sigmoid(log_odds: ColumnLike) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-as_column(log_odds)))


def log_square_bucket(count: ColumnLike) -> Column:
    """Discretize a long-tailed count into a few dozen buckets using ``floor(ln(1 + n)^2)``."""
    return floor(F.pow(log1p(count), 2))


def bin_index(
    value: ColumnLike, edges: Sequence[float], closed: str = "right"
) -> Column:
    """Return the value's zero-based bin index given ascending ``edges``, or null for null and NaN.

    With ``closed="right"``, a value equal to an edge falls in the lower bin.
    """
    if closed not in ("left", "right"):
        raise ValueError(f"closed must be 'left' or 'right', not {closed!r}")
    value = as_column(value)
    bin_expr = when(value.isNull() | isnan(value), lit(None).cast("int"))
    for index, edge in enumerate(edges):
        bin_expr = bin_expr.when(
            value <= edge if closed == "right" else value < edge, index
        )
    return bin_expr.otherwise(len(edges))


def bin_label(
    value: ColumnLike, edges: Sequence[float], labels: Sequence, closed: str = "right"
) -> Column:
    """Like :func:`bin_index`, but return the bin's label. Requires one label per bin."""
    if len(labels) != len(edges) + 1:
        raise ValueError(f"{len(edges)} edges need {len(edges) + 1} labels")
    return get(lit(list(labels)), bin_index(value, edges, closed))


def dot(left: ColumnLike, right: ColumnLike) -> Column:
    """Compute the dot product of two arrays in double precision."""
    return aggregate(
        zip_with(left, right, lambda a, b: a.cast("double") * b),
        lit(0.0),
        lambda acc, x: acc + x,
    )


def l2_normalize(vector: ColumnLike) -> Column:
    """Scale an array to unit L2 norm. A zero vector yields an array of nulls."""
    return bind_once(
        vector,
        lambda v: bind_once(
            sqrt(dot(v, v)), lambda norm: transform(v, lambda x: safe_divide(x, norm))
        ),
    )


def cosine(left: ColumnLike, right: ColumnLike) -> Column:
    """Compute the cosine similarity of two arrays, or null if either is a zero vector."""
    return safe_divide(dot(left, right), sqrt(dot(left, left) * dot(right, right)))


def pearson(left: ColumnLike, right: ColumnLike) -> Column:
    """Aggregate function: return the Pearson correlation of two non-null columns, or null if either is constant."""
    has_variance = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    return when(
        has_variance,
        safe_divide(covar_pop(left, right), stddev_pop(left) * stddev_pop(right)),
    )
