"""Feature selection. Data is aggregated once into correlations or bin counts, and selection runs on those aggregates."""

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from signalmill.operators.binning import (
    equal_frequency_bins,
    mutual_information,
    target_distribution,
)
from signalmill.operators.correlation import CorrelationMatrix
from signalmill.runtime import run_concurrently

# Treat scores within this relative tolerance as tied, so results do not depend on floating-point summation order.
_TIE_TOLERANCE = 1e-9
_PERFECT_FIT_TOLERANCE = 1e-11


def argmax_by_name(scores: Mapping[str, float]) -> str:
    """Return the name with the highest score, breaking ties lexicographically."""
    max_score = max(scores.values())
    return min(
        name
        for name, score in scores.items()
        if math.isclose(score, max_score, rel_tol=_TIE_TOLERANCE)
    )


def find_redundant_features(
    scores: Mapping[str, float], matrix: CorrelationMatrix, threshold: float
) -> dict[str, str | None]:
    """Greedily select features in descending score order, skipping those correlated with a selected feature.

    Maps selected features to ``None``, and each redundant feature to the first selected feature with which its
    absolute correlation is at least ``threshold``.
    """
    redundant_with, selected = {}, []
    for name in sorted(scores, key=lambda name: (-scores[name], name)):
        is_correlated = np.abs(matrix.among([name], selected)[0]) >= threshold
        redundant_with[name] = (
            selected[is_correlated.argmax()] if is_correlated.any() else None
        )
        if redundant_with[name] is None:
            selected.append(name)
    return redundant_with


def variance_inflation_factors(
    matrix: CorrelationMatrix, features: Sequence[str]
) -> dict[str, float]:
    """Compute each feature's VIF, ``1 / (1 - R^2)``, by regressing it on the others with an intercept.

    The VIF is infinite for a perfect fit.
    """

    def compute_vif(name: str) -> float:
        predictors = [feature for feature in features if feature != name]
        correlations = matrix.among(predictors, [name])[:, 0]
        unexplained_variance = (
            1
            - correlations
            @ np.linalg.lstsq(
                matrix.among(predictors, predictors), correlations, rcond=1e-13
            )[0]
        )
        return (
            float(1 / unexplained_variance)
            if unexplained_variance > _PERFECT_FIT_TOLERANCE
            else math.inf
        )

    return {name: compute_vif(name) for name in features}


def eliminate_collinear(
    matrix: CorrelationMatrix, max_vif: float = 5.0
) -> tuple[dict[str, float], dict[str, float]]:
    """Iteratively drop the feature with the highest VIF until none exceeds ``max_vif``.

    Returns the VIFs of the dropped features, in removal order, and the VIFs of the remaining features.
    """
    dropped = {}
    vifs = variance_inflation_factors(matrix, matrix.names)
    while vifs and max(vifs.values()) > max_vif:
        feature_to_drop = argmax_by_name(vifs)
        dropped[feature_to_drop] = vifs.pop(feature_to_drop)
        vifs = variance_inflation_factors(matrix, list(vifs))
    return dropped, vifs


def univariate_scores(
    df: DataFrame, target: str, max_bins: int = 10
) -> dict[str, tuple[float, float]]:
    """Compute chi-square and mutual information per feature from non-negative ``(feature, value, target)`` rows.

    Chi-square compares the feature's sum in each class with the sum expected from that class's share of rows.
    Mutual information is maximised over equal-frequency binnings of 2 to ``max_bins`` bins, so it also captures
    non-monotonic relationships. Features not observed in both classes are omitted.
    """
    distribution_df = target_distribution(df, target)
    value = col("value")
    totals_df = distribution_df.groupBy("feature").agg(
        F.sum("count"),
        F.sum("bads"),
        F.sum(value * col("count")),
        F.sum(value * col("bads")),
    )
    totals, binnings = run_concurrently(
        df.sparkSession,
        totals_df.collect,
        lambda: equal_frequency_bins(distribution_df, range(2, max_bins + 1)),
    )
    scores = {}
    for feature, row_count, bad_count, value_sum, bad_value_sum in totals:
        if 0 < bad_count < row_count:
            bad_rate = bad_count / row_count
            chi_square = (
                (bad_value_sum - value_sum * bad_rate) ** 2
                / (value_sum * bad_rate * (1 - bad_rate))
                if value_sum
                else 0.0
            )
            scores[feature] = chi_square, max(
                map(mutual_information, binnings[feature].values())
            )
    return scores
