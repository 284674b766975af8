"""Exact, distributed order statistics.

Spark's built-in ``percentile`` gathers all distinct values of a column in a single task. This module instead counts
each value, computes cumulative counts with a skew-tolerant window, and collects only the rows at the required ranks.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    struct,
)

from signalmill.functions.columns import alias_columns
from signalmill.functions.numeric import int_div
from signalmill.operators.ordered import (
    OrderedGroups,
    group_size,
    group_sum,
    row_index,
    sum_before,
)
from signalmill.operators.reshape import melt_numeric_columns
from signalmill.sources.storage import materialize


def value_distribution(
    df: DataFrame,
    sum_exprs: Mapping[str, Column] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Aggregate ``(feature, value)`` rows into a frequency table with one row per feature and distinct non-null value.

    ``count`` is the value's frequency, ``before`` is the cumulative count of smaller values, and ``total`` is the
    feature's total count. ``position`` is the value's zero-based index among the feature's ``distinct`` values.
    Each expression in ``sum_exprs`` is summed per value.
    """
    agg_exprs = {
        name: F.sum(expr)
        for name, expr in {"count": weight or lit(1), **(sum_exprs or {})}.items()
    }
    counts_df = materialize(
        df.filter(col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(*alias_columns(**agg_exprs))
    )
    groups = OrderedGroups.of(counts_df, ["feature"], ["value"])
    return groups.scan(
        before=sum_before("count"),
        total=group_sum("count"),
        position=row_index(),
        distinct=group_size(),
    ).rows


def distribution_quantiles(
    distribution_df: DataFrame, probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Compute linearly interpolated quantiles for each feature in a :func:`value_distribution` result."""
    rational_probs = [
        Fraction(probability).limit_denominator(10**6) for probability in probabilities
    ]
    lower_ranks = [
        int_div((col("total") - 1) * prob.numerator, prob.denominator)
        for prob in rational_probs
    ]
    covers_rank = reduce(
        or_,
        [
            rank.between(col("before") - 1, col("before") + col("count") - 1)
            for rank in lower_ranks
        ],
    )
    rows_by_feature = defaultdict(list)
    for row in (
        distribution_df.filter(covers_rank)
        .select("feature", "value", "before", "total")
        .collect()
    ):
        rows_by_feature[row.feature].append(row)
    return {
        feature: [_interpolate(rows, prob) for prob in rational_probs]
        for feature, rows in rows_by_feature.items()
    }


def _interpolate(rows: list[Row], probability: Fraction) -> float:
    lower_rank, fraction = divmod((rows[0].total - 1) * probability, 1)
    low, high = (
        max(row.value for row in rows if row.before <= rank)
        for rank in (lower_rank, lower_rank + 1)
    )
    return low + (high - low) * float(fraction)


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute interpolated quantiles of each column's finite values. Quantiles are ``None`` if there are none."""
    quantiles = (
        distribution_quantiles(
            value_distribution(melt_numeric_columns(df, columns)), probabilities
        )
        if columns
        else {}
    )
    return {
        column: quantiles.get(column, [None] * len(probabilities)) for column in columns
    }


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute the interpolated median of each column's finite values."""
    return {
        column: median
        for column, (median,) in column_quantiles(df, columns, [0.5]).items()
    }


def approximate_edges(
    df: DataFrame, percentiles: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Compute approximate bin edges from ``(feature, value)`` rows using mergeable quantile sketches.

    Returns ``(feature, percent, edge, at_or_below, total)`` rows. Each edge is an observed value with a rank error
    of at most ``total / accuracy``. The counts are exact and require a second pass over ``df``.
    """
    df = df.filter(col("value").isNotNull())
    approx_edges = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    edges_df = materialize(df.groupBy("feature").agg(approx_edges.alias("edges")))
    bins = [
        struct(
            *alias_columns(
                percent=lit(percentile),
                edge=F.max(col("edges")[index]),
                at_or_below=count_if(col("value") <= col("edges")[index]),
                total=count("*"),
            )
        )
        for index, percentile in enumerate(percentiles)
    ]
    bins_df = (
        df.join(edges_df, "feature").groupBy("feature").agg(array(*bins).alias("bins"))
    )
    return bins_df.select("feature", inline("bins"))
