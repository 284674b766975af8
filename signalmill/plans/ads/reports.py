"""Exploratory data analysis reports for the click log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from signalmill.functions.columns import alias_columns
from signalmill.functions.numeric import bin_label
from signalmill.operators.aggregates import find_frequent_values, rate_breakdown
from signalmill.operators.joins import key_overlap
from signalmill.operators.reshape import level_counts, union_tables
from signalmill.plans.ads.inputs import (
    AD_ATTRIBUTES,
    CLICK_FIELDS,
    USER_ATTRIBUTES,
    is_labelled,
    is_unlabelled,
    read_clicks,
)
from signalmill.runtime import create_local_dataframe
from signalmill.sources.tables import read_table

DIMENSIONS = (
    ("day",),
    ("hour",),
    ("position_type",),
    ("connection_type",),
    ("advertiser_id",),
    ("app_category",),
    ("gender",),
    ("app_category", "connection_type"),
)
FREQUENCY_BUCKETS = [2**power for power in range(11)]


def conversion_breakdown(
    spark: SparkSession, data_dir: str, dimensions: Sequence[Sequence[str]] = DIMENSIONS
) -> DataFrame:
    """Break down click volume and conversion rate by click, creative and user columns, singly or in combination."""
    required = {column for dimension in dimensions for column in dimension}
    ad_columns, user_columns = (
        [column for column in columns if column in required]
        for columns in (AD_ATTRIBUTES, USER_ATTRIBUTES)
    )
    breakdown = rate_breakdown(
        read_clicks(spark, data_dir, ad_columns, user_columns).filter(is_labelled()),
        dimensions,
        "label",
    )
    labelled_count = read_clicks(spark, data_dir).filter(is_labelled()).count()
    metrics = alias_columns(
        clicks="events",
        conversions="positives",
        rate="rate",
        share=col("events") / max(labelled_count, 1),
    )
    return breakdown.select("dimension", "level", *metrics)


def key_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key overlap between train and test, and between clicks and dimension tables, to anticipate cold starts."""
    clicks = read_table(spark, data_dir, "ad_clicks")
    train = clicks.filter(is_labelled())
    test = clicks.filter(is_unlabelled())
    comparisons = {
        "train_test_users": key_overlap(train, test, ["user_id"]),
        "train_test_pairs": key_overlap(train, test, ["user_id", "creative_id"]),
        "click_profile_users": key_overlap(
            clicks, read_table(spark, data_dir, "user_profiles"), ["user_id"]
        ),
        "click_install_users": key_overlap(
            clicks, read_table(spark, data_dir, "app_installs"), ["user_id"]
        ),
        "click_creatives": key_overlap(
            clicks, read_table(spark, data_dir, "ad_creatives"), ["creative_id"]
        ),
    }
    return union_tables(comparisons, "comparison")


def feature_sparsity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the one-hot features of training clicks by frequency, to assess whether hashing or pruning is worthwhile.

    Buckets are powers of two; -1 is the overflow bucket for frequencies above the largest.
    """
    levels = level_counts(
        read_table(spark, data_dir, "ad_clicks").filter(is_labelled()), CLICK_FIELDS
    )
    bucket = bin_label("count", FREQUENCY_BUCKETS, [*FREQUENCY_BUCKETS, -1])
    buckets = (
        levels.groupBy(bucket)
        .agg(*alias_columns(features=count("*"), occurrences=F.sum("count")))
        .collect()
    )
    num_features = sum(row.features for row in buckets)
    rows = [(*row, len(CLICK_FIELDS) / num_features) for row in buckets]
    return create_local_dataframe(
        spark, rows, "bucket int, features bigint, occurrences bigint, density double"
    )


def approx_frequent_values(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find heavy-hitter users, creatives and ad positions, using ``min_share`` of all clicks as the threshold."""
    clicks = read_table(spark, data_dir, "ad_clicks")
    return find_frequent_values(
        clicks, ["user_id", "creative_id", "position_id"], min_share
    ).withColumnRenamed("count", "clicks")
