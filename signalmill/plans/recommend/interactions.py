"""Prepare user-product interactions for recommenders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from signalmill.functions.columns import alias_columns
from signalmill.functions.hashing import random_choice
from signalmill.functions.numeric import finite_or_null
from signalmill.operators.events import padded_sequences
from signalmill.operators.ordered import OrderedGroups
from signalmill.operators.sampling import folds_within, mark_last
from signalmill.operators.skew import KeyProfile
from signalmill.plans.targeting.inputs import read_actions
from signalmill.sources import storage
from signalmill.sources.tables import read_table
from signalmill.sources.workspace import Workspace
from signalmill.streaming.runner import (
    FILES_PER_BATCH,
    read_file_stream,
    maintain_aggregate_table,
)

USER_SPLIT_FRACTIONS = {"train": 0.8, "valid": 0.1, "test": 0.1}


def interaction_sequences(
    spark: SparkSession, data_dir: str, length: int = 200, min_length: int = 20
) -> DataFrame:
    """Split each user's product history into padded, fixed-length sequences for a sequential recommender."""
    actions = read_actions(spark, data_dir, "product_id").dropna(subset=["product_id"])
    history = storage.materialize(
        actions.select("user_id", "action_time", "action_id", "product_id")
    )
    sequences = padded_sequences(
        history,
        "user_id",
        ["action_time", "action_id"],
        "product_id",
        length,
        min_length,
    )
    return sequences.withColumnRenamed("items", "products")


def interaction_splits(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Assign reviews to three evaluation splits: leave-last-out, k-fold within each product, and user-level holdout."""
    reviews = read_table(spark, data_dir, "reviews").select(
        "review_id", "user_id", "product_id", "review_time"
    )
    key_profile = KeyProfile(reviews, reviews.columns)
    with_holdout = mark_last(
        OrderedGroups.of(
            reviews, ["user_id"], ["review_time", "review_id"], key_profile
        ),
        "held_out",
    )
    with_folds = folds_within(
        OrderedGroups.of(with_holdout, ["product_id"], ["review_id"], key_profile),
        folds,
    )
    user_split = random_choice(USER_SPLIT_FRACTIONS, "user split", "user_id")
    return with_folds.select(
        "review_id", "held_out", "fold", user_split.alias("user_split")
    )


def latest_rating_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Upsert streamed reviews into a table of the latest rating per user and product.

    New Parquet files in ``input_dir`` are read in micro-batches, and completed batches are skipped. Spark's state store
    holds the review IDs and the latest review per (user, product) key, so redelivered reviews are deduplicated and
    each batch writes only the keys that changed.
    """
    workspace = Workspace.open(spark, "latest_rating_merge", output_dir)
    valid_reviews = read_file_stream(
        spark, input_dir, "reviews", files_per_batch
    ).filter(finite_or_null("rating").isNotNull())
    keys = ["user_id", "product_id"]
    latest = F.max(struct("review_time", "review_id", "rating"))
    aggregates = alias_columns(
        **{name: latest[name] for name in ("review_id", "rating", "review_time")},
        reviews=count("*")
    )
    ratings = valid_reviews.dropDuplicates(["review_id"]).groupBy(keys).agg(*aggregates)
    return maintain_aggregate_table(workspace, "ratings", ratings, keys, every)
