"""Supervised binning of many numeric features at once.

Spark aggregates each feature into at most a few hundred ordered pre-bins with exact target counts. The final
bins are computed from these pre-bins alone, so that step does not depend on the size of the table.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, least, lit, when

from signalmill.functions.columns import alias_columns
from signalmill.functions.hashing import random_below
from signalmill.functions.numeric import indicator, int_div
from signalmill.operators.quantiles import value_distribution

_SCORE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Bin:
    """A value range from ``low`` to ``high``, with its row count (``rows``) and target sum (``bads``)."""

    low: float
    high: float
    rows: int
    bads: float

    @classmethod
    def union(cls, bins: Iterable["Bin"]) -> "Bin":
        """Merge adjacent bins, given in ascending order, into a single bin."""
        bins = list(bins)
        return cls(
            bins[0].low,
            bins[-1].high,
            sum(bin_.rows for bin_ in bins),
            sum(bin_.bads for bin_ in bins),
        )

    @property
    def rate(self) -> Fraction:
        """The mean target as an exact fraction, so that equal rates compare equal."""
        return Fraction(self.bads) / self.rows


def is_monotone(bins: Sequence[Bin], strictly: bool = False) -> bool:
    """Return whether the bin rates are monotonic; ``strictly`` also rejects equal adjacent rates."""
    signs = {(b.rate > a.rate) - (b.rate < a.rate) for a, b in pairwise(bins)}
    return not {1, -1} <= signs and not (strictly and 0 in signs)


def target_distribution(values_df: DataFrame, target: str) -> DataFrame:
    """Return the value distribution of ``(feature, value, target)`` rows, with each value's target sum as ``bads``."""
    return value_distribution(values_df, {"bads": col(target)})


def _count_cuts_below(position: Column, span: Column, num_bins: Column | int) -> Column:
    """Count the cut points ``span * i div num_bins``, for i from 1 to ``num_bins - 1``, below ``position``."""
    return when(
        position > 0, least(lit(num_bins) - 1, int_div(position * num_bins - 1, span))
    ).otherwise(0)


def _collect_bins(
    distribution: DataFrame, keys: Sequence[str], bin_index: Column
) -> dict[tuple, dict[int, Bin]]:
    aggregates = alias_columns(
        low=F.min("value"), high=F.max("value"), rows=F.sum("count"), bads=F.sum("bads")
    )
    bins_by_key = defaultdict(dict)
    for row in sorted(
        distribution.groupBy(*keys, bin_index.alias("cell")).agg(*aggregates).collect()
    ):
        bins_by_key[row[: len(keys)]][row.cell] = Bin(
            row.low, row.high, row.rows, row.bads
        )
    return bins_by_key


def equal_frequency_bins(
    distribution: DataFrame, bin_counts: Sequence[int]
) -> dict[str, dict[int, list[Bin]]]:
    """Return each feature's non-empty quantile bins for every count in ``bin_counts``. Equal values share a bin."""
    exploded_df = distribution.withColumn("parts", explode(lit(list(bin_counts))))
    bin_index = _count_cuts_below(col("before"), col("total") - 1, col("parts"))
    binnings = defaultdict(dict)
    for (feature, num_bins), bins in _collect_bins(
        exploded_df, ["feature", "parts"], bin_index
    ).items():
        binnings[feature][num_bins] = list(bins.values())
    return dict(binnings)


def percentile_edges(
    distribution: DataFrame, percents: Sequence[int], out_of: int = 100
) -> dict[str, list[float]]:
    """Return each feature's distinct values at the quantiles ``percent / out_of``, without interpolation."""
    prebins = _collect_bins(
        distribution,
        ["feature"],
        _count_cuts_below(col("before"), col("total") - 1, out_of),
    )
    return {
        feature: sorted(
            {
                max(bin_.high for index, bin_ in bins.items() if index < percent)
                for percent in percents
            }
        )
        for (feature,), bins in prebins.items()
    }


def finest_monotone_bins(
    distribution: DataFrame, max_quantiles: int = 20
) -> dict[str, tuple[int, list[Bin]]]:
    """Return, per feature, the largest quantile count that gives strictly monotonic rates, and its bins."""

    def select_finest(binnings: dict[int, list[Bin]]) -> tuple[int, list[Bin]]:
        num_quantiles = max(
            (
                n
                for n, bins in binnings.items()
                if len(bins) > 1 and is_monotone(bins, strictly=True)
            ),
            default=1,
        )
        return num_quantiles, binnings[num_quantiles]

    candidates = equal_frequency_bins(distribution, range(1, max_quantiles + 1))
    return {
        feature: select_finest(binnings) for feature, binnings in candidates.items()
    }


def chi_merge_bins(
    distribution: DataFrame, max_bins: int = 5, max_groups: int = 100
) -> dict[str, list[Bin]]:
    """Return at most ``max_bins`` bins with monotonic rates for each feature that has at least one bad row.

    Distinct values start in up to ``max_groups`` groups, each scored by the chi-square of its bad count against
    the overall rate. The lowest-scoring bin is then repeatedly merged with its lower-scoring neighbour.
    """
    position = col("position")
    distinct = col("distinct")
    group = when(
        distinct > max_groups, _count_cuts_below(position, distinct, max_groups)
    ).otherwise(position)
    prebins = {
        feature: list(bins.values())
        for (feature,), bins in _collect_bins(distribution, ["feature"], group).items()
    }
    return {
        feature: _merge_lowest_scoring_bins(bins, max_bins)
        for feature, bins in prebins.items()
        if Bin.union(bins).bads > 0
    }


def _merge_lowest_scoring_bins(bins: list[Bin], max_bins: int) -> list[Bin]:
    overall_rate = float(Bin.union(bins).rate)
    scores = [
        (bin_.rows * overall_rate - bin_.bads) ** 2 / (bin_.rows * overall_rate)
        for bin_ in bins
    ]

    def argmin_score(indices: Sequence[int]) -> int:
        min_score = min(scores[i] for i in indices)
        return next(i for i in indices if scores[i] <= min_score + _SCORE_TOLERANCE)

    while len(bins) > max_bins or not is_monotone(bins):
        min_index = argmin_score(range(len(bins)))
        start = min(
            min_index,
            argmin_score(
                [i for i in (min_index - 1, min_index + 1) if 0 <= i < len(bins)]
            ),
        )
        pair = slice(start, start + 2)
        bins[pair] = [Bin.union(bins[pair])]
        scores[pair] = [sum(scores[pair])]
    return bins


def tree_bins(
    values_df: DataFrame,
    key: str,
    target: str,
    max_depth: int = 4,
    min_rows: int = 16,
    folds: int = 3,
    cells: int = 256,
) -> dict[str, tuple[int, list[Bin]]]:
    """Fit a decision tree per feature and return its cross-validated depth and its leaves as bins.

    A single pass computes per-fold counts in ``cells`` equal-frequency pre-bins. The trees for all folds and depths
    are fitted on those counts. They split on squared error, which is equivalent to Gini impurity for a 0/1 target.
    """
    fold = random_below(folds, "tree folds", key)
    target_col = col(target)
    fold_sums = {
        f"{name}_{k}": indicator(fold == k) * value
        for k in range(folds)
        for name, value in (("rows", 1), ("bads", target_col))
    }
    histogram = (
        value_distribution(values_df, fold_sums)
        .groupBy(
            "feature",
            _count_cuts_below(col("before"), col("total") - 1, cells).alias("cell"),
        )
        .agg(
            *alias_columns(
                low=F.min("value"),
                high=F.max("value"),
                counts=array(*map(F.sum, fold_sums)),
            )
        )
    )
    binnings = {}
    for feature, feature_rows in groupby(
        sorted(histogram.collect()), lambda row: row.feature
    ):
        feature_rows = list(feature_rows)
        counts = np.array([row.counts for row in feature_rows], dtype=float).reshape(
            -1, folds, 2
        )
        best_depth = min(
            range(1, max_depth + 1),
            key=lambda depth: _cross_validation_error(counts, depth, min_rows),
        )
        prebins = [
            Bin(row.low, row.high, int(sum(row.counts[::2])), sum(row.counts[1::2]))
            for row in feature_rows
        ]
        binnings[feature] = best_depth, [
            Bin.union(prebins[leaf])
            for leaf in _fit_tree_leaves(counts.sum(axis=1), best_depth, min_rows)
        ]
    return binnings


def _fit_tree_leaves(
    counts: np.ndarray, depth: int, min_rows: int, start: int = 0
) -> list[slice]:
    """Greedily split pre-bins of ``(rows, bads)`` counts and return the leaves as slices."""
    left = counts.cumsum(axis=0)[:-1]
    right = counts.sum(axis=0) - left
    valid_splits = np.flatnonzero((left[:, 0] >= min_rows) & (right[:, 0] >= min_rows))
    left_rows, left_bads = left[valid_splits].T
    right_rows, right_bads = right[valid_splits].T
    gains = (
        (left_bads / left_rows - right_bads / right_rows) ** 2 * left_rows * right_rows
    )
    if depth == 0 or not gains.any():
        return [slice(start, start + len(counts))]
    split = int(valid_splits[gains.argmax()]) + 1
    return _fit_tree_leaves(
        counts[:split], depth - 1, min_rows, start
    ) + _fit_tree_leaves(counts[split:], depth - 1, min_rows, start + split)


def _cross_validation_error(counts: np.ndarray, depth: int, min_rows: int) -> float:
    """Return the total out-of-fold squared error, up to an additive constant."""
    error = 0.0
    for holdout_counts in counts.transpose(1, 0, 2):
        train_counts = counts.sum(axis=1) - holdout_counts
        for leaf in _fit_tree_leaves(train_counts, depth, min_rows):
            train_rows, train_bads = train_counts[leaf].sum(axis=0)
            holdout_rows, holdout_bads = holdout_counts[leaf].sum(axis=0)
            rate = train_bads / max(train_rows, 1)
            error += holdout_rows * rate**2 - 2 * holdout_bads * rate
    return error


def mutual_information(bins: Sequence[Bin]) -> float:
    """Return the mutual information, in bits, between the bin assignment and a 0/1 target."""

    def weighted_entropy(bin_: Bin) -> float:
        return -sum(
            count * math.log2(count / bin_.rows)
            for count in (bin_.bads, bin_.rows - bin_.bads)
            if count
        )

    merged = Bin.union(bins)
    return (
        max(weighted_entropy(merged) - sum(map(weighted_entropy, bins)), 0.0)
        / merged.rows
    )


def find_bin_index(value: float, bins: Sequence[Bin]) -> int:
    """Return the index of the bin that a value falls in. The first and last bins are open-ended."""
    return bisect_left([bin_.high for bin_ in bins[:-1]], value)
