"""Shared inputs for the targeting jobs: the shop's action log and user profiles."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from signalmill.functions.json_text import is_json_object, json_numbers
from signalmill.functions.numeric import finite_or_null, indicator
from signalmill.functions.times import start_of_day
from signalmill.operators.reshape import entries_to_map
from signalmill.sources.tables import read_table

BROWSE, ADD_TO_CART, REMOVE, PURCHASE, FOLLOW, CLICK = ACTION_TYPES = range(1, 7)

FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2024, 4, 29)
# Models train on data before this date and predict the 30-day window that starts on it.
CUTOFF = date(2024, 3, 31)

PROFILE_CATEGORICAL_COLUMNS = ("gender", "education", "marriage_status", "have_baby")


def is_action(action_type: int) -> Column:
    """Return a predicate that matches rows of the given action type."""
    return col("action_type") == action_type


def read_actions(
    spark: SparkSession,
    data_dir: str,
    *columns: str,
    since: date | None = None,
    before: date | None = None
) -> DataFrame:
    """Read actions with a non-null user ID, including ``day`` and ``columns``, and deduplicate redelivered events."""
    actions_df = read_table(spark, data_dir, "user_actions").filter(
        col("user_id").isNotNull()
    )
    if since:
        actions_df = actions_df.filter(col("action_time") >= start_of_day(since))
    if before:
        actions_df = actions_df.filter(col("action_time") < start_of_day(before))
    deduplicated_df = actions_df.select(
        "action_id", "user_id", "action_time", "action_type", *columns
    ).distinct()
    return deduplicated_df.withColumn("day", col("action_time").cast("date"))


def shopping_measures() -> dict[str, Column]:
    """Return per-action browse and purchase measures. Non-finite values become null, so sums ignore them."""
    return {
        "browses": indicator(is_action(BROWSE)),
        "browse_seconds": when(is_action(BROWSE), finite_or_null("duration")),
        "purchases": indicator(is_action(PURCHASE)),
        "spent": when(is_action(PURCHASE), finite_or_null("amount")),
    }


def with_preferences(users_df: DataFrame) -> DataFrame:
    """Parse ``category_preference`` into a ``preferences`` map and flag valid JSON objects as ``readable``."""
    validated_df = users_df.withColumn(
        "readable", is_json_object("category_preference")
    )
    parsed_df = validated_df.withColumn(
        "preferences", when(col("readable"), json_numbers("category_preference"))
    )
    return parsed_df.withColumn("preferences", entries_to_map("preferences"))
