"""Outlier detection based on exact order statistics. Rows are flagged, never dropped."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, sqrt, when

from signalmill.functions.columns import alias_columns
from signalmill.functions.numeric import finite_or_null, total
from signalmill.operators.quantiles import (
    column_medians,
    distribution_quantiles,
    value_distribution,
)
from signalmill.runtime import create_local_dataframe

# The 75th percentile of the standard normal distribution, used to scale deviation / MAD to a modified z-score.
MAD_SCALE = 0.6745


def _exceeds_mad_limit(deviation: Column, mad: Column, threshold: float) -> Column:
    return when(mad > 0, MAD_SCALE * deviation / mad > threshold).otherwise(
        deviation > 0
    )


def _quantile_table(
    distribution_df: DataFrame, probabilities: dict[str, float]
) -> DataFrame:
    """Build a lookup table of named quantiles. It has one row per feature, so it is small enough to broadcast."""
    quantiles_by_feature = distribution_quantiles(
        distribution_df, list(probabilities.values())
    )
    schema = ", ".join(
        ["feature string", *[f"{name} double" for name in probabilities]]
    )
    rows = [
        (feature, *quantiles) for feature, quantiles in quantiles_by_feature.items()
    ]
    return broadcast(create_local_dataframe(distribution_df.sparkSession, rows, schema))


def flag_outliers(
    df: DataFrame,
    coverage: float = 0.95,
    mad_threshold: float = 3.5,
    iqr_factor: float = 1.5,
) -> DataFrame:
    """Add three outlier flags to non-null ``(feature, value)`` rows.

    ``by_percentile``: the value is outside the central ``coverage`` fraction of the feature's values.
    ``by_mad``: its modified z-score exceeds ``mad_threshold``.
    ``by_iqr``: it is more than ``iqr_factor`` interquartile ranges below Q1 or above Q3.
    """
    value = col("value")
    deviation = F.abs(value - col("_median"))
    distribution_df = value_distribution(df)
    probabilities = {
        "_low": (1 - coverage) / 2,
        "_q1": 0.25,
        "_median": 0.5,
        "_q3": 0.75,
        "_high": (1 + coverage) / 2,
    }
    quantiles_df = _quantile_table(distribution_df, probabilities)
    deviations_df = distribution_df.join(quantiles_df, "feature").select(
        "feature", *alias_columns(value=deviation, weight="count")
    )
    mad_df = _quantile_table(
        value_distribution(deviations_df, weight="weight"), {"_mad": 0.5}
    )
    margin = iqr_factor * (col("_q3") - col("_q1"))
    flags = alias_columns(
        by_percentile=~value.between(col("_low"), col("_high")),
        by_mad=_exceeds_mad_limit(deviation, col("_mad"), mad_threshold),
        by_iqr=~value.between(col("_q1") - margin, col("_q3") + margin),
    )
    return (
        df.join(quantiles_df, "feature")
        .join(mad_df, "feature")
        .select(*df.columns, *flags)
    )


def flag_multivariate_outliers(
    df: DataFrame, columns: Sequence[str], mad_threshold: float = 3.5
) -> DataFrame:
    """Add each row's Euclidean ``distance`` from the column medians and a MAD-based ``is_outlier`` flag.

    Both are null for rows with a missing value in any of ``columns``.
    """
    deviations = [
        finite_or_null(column) - lit(median)
        for column, median in column_medians(df, columns).items()
    ]
    distance_df = df.withColumn(
        "distance", sqrt(total(deviation * deviation for deviation in deviations))
    )
    mad = lit(column_medians(distance_df, ["distance"])["distance"]).cast("double")
    return distance_df.withColumn(
        "is_outlier", _exceeds_mad_limit(col("distance"), mad, mad_threshold)
    )
