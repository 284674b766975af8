"""Readers for the click log and its dimension tables, shared by the ad jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from signalmill.functions.codes import main_category, parent_code, sub_category
from signalmill.functions.numeric import bin_index
from signalmill.functions.times import PACKED_DAY_MULTIPLIER, packed_day, packed_hour
from signalmill.operators.joins import left_join_tables
from signalmill.runtime import collect_bounded, ensure_parallelism
from signalmill.sources.tables import read_table

UNLABELLED = -1
FIRST_CLICK_DAY = 17
VALIDATION_DAY = 30
TEST_DAY = 31
# Each day becomes a partition. More than 100 years of distinct days means the times are not in the packed format.
MAX_DAYS = 36_600
AGE_EDGES = (0, 18, 25, 35, 45, 55, 65)

CONTEXT_FIELDS = (
    "position_id",
    "site_set",
    "position_type",
    "connection_type",
    "telecoms_operator",
)
CLICK_FIELDS = ("creative_id", "user_id", *CONTEXT_FIELDS)
AD_IDS = ("ad_id", "campaign_id", "advertiser_id", "app_id")
AD_ATTRIBUTES = (
    *AD_IDS,
    "app_platform",
    "app_category",
    "main_category",
    "sub_category",
)
DEMOGRAPHICS = ("gender", "education", "marriage_status", "have_baby")
USER_ATTRIBUTES = (
    "age",
    "age_band",
    *DEMOGRAPHICS,
    "home_province",
    "residence_province",
)


def is_labelled() -> Column:
    """Return a predicate for clicks with a known label."""
    return col("label").isin(0, 1)


def is_unlabelled() -> Column:
    """Return a predicate for unlabelled clicks, which are still to be scored."""
    return col("label") == UNLABELLED


def is_on_days(days: Sequence[int]) -> Column:
    """Return a predicate for clicks on the given days. The extra ``click_time`` range filter enables data skipping."""
    min_day = min(days, default=0)
    max_day = max(days, default=0)
    in_range = col("click_time").between(
        (min_day - 1) * PACKED_DAY_MULTIPLIER, (max_day + 1) * PACKED_DAY_MULTIPLIER
    )
    return in_range & col("day").isin(*days)


def read_creatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read creatives and decode the app category into main category and subcategory."""
    derived_columns = {
        "main_category": main_category("app_category"),
        "sub_category": sub_category("app_category"),
    }
    return read_table(spark, data_dir, "ad_creatives").withColumns(derived_columns)


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read user profiles and derive age band and province columns."""
    derived_columns = {
        "age_band": bin_index("age", AGE_EDGES),
        "home_province": parent_code("hometown"),
        "residence_province": parent_code("residence"),
    }
    return read_table(spark, data_dir, "user_profiles").withColumns(derived_columns)


def read_clicks(
    spark: SparkSession,
    data_dir: str,
    ad: Sequence[str] = (),
    user: Sequence[str] = (),
    heavy: bool = False,
) -> DataFrame:
    """Read clicks with ``day`` and ``hour``, and left join the requested creative and user attributes.

    Set ``heavy`` to ensure enough parallelism when expensive per-row work runs before the first shuffle.
    """
    clicks = read_table(spark, data_dir, "ad_clicks")
    clicks = ensure_parallelism(clicks, "click_id") if heavy else clicks
    dimensions = []
    if user:
        dimensions.append(
            (["user_id"], read_users(spark, data_dir).select("user_id", *user))
        )
    if ad:
        dimensions.append(
            (
                ["creative_id"],
                read_creatives(spark, data_dir).select("creative_id", *ad),
            )
        )
    clicks_with_time = clicks.withColumns(
        {"day": packed_day("click_time"), "hour": packed_hour("click_time")}
    )
    return left_join_tables(clicks_with_time, dimensions, "click_id")


def list_click_days(spark: SparkSession, data_dir: str) -> list[int]:
    """Return the distinct days in the click log, in ascending order."""
    days_df = read_clicks(spark, data_dir).select("day").distinct()
    return sorted(row.day for row in collect_bounded(days_df, MAX_DAYS, "days"))


def read_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct (creative, user) pair in the click log with its maximum label."""
    return (
        read_table(spark, data_dir, "ad_clicks")
        .groupBy("creative_id", "user_id")
        .agg(F.max("label").alias("label"))
    )
