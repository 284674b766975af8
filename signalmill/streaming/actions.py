"""Running totals of user shopping actions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from signalmill.functions.columns import alias_columns
from signalmill.functions.numeric import fill_null
from signalmill.plans.targeting.inputs import shopping_measures
from signalmill.sources.workspace import Workspace
from signalmill.streaming.runner import (
    FILES_PER_BATCH,
    read_file_stream,
    maintain_aggregate_table,
)


def stream_user_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain each user's totals and latest action from a stream with at-least-once delivery.

    Actions are deduplicated by ID in Spark's state store before they are aggregated into the ``totals`` table.
    """
    workspace = Workspace.open(spark, "stream_user_totals", output_dir)
    actions_df = read_file_stream(
        spark, input_dir, "user_actions", files_per_batch
    ).dropna(subset=["user_id"])
    measures = shopping_measures()
    aggs = alias_columns(
        actions=count("*"),
        purchases=F.sum(measures["purchases"]),
        spent=fill_null(F.sum(measures["spent"]), 0.0),
        first_action=F.min("action_time"),
        last_action=F.max("action_time"),
        last_product_id=F.max(struct("action_time", "action_id", "product_id"))[
            "product_id"
        ],
    )
    user_totals_df = (
        actions_df.dropDuplicates(["action_id"]).groupBy("user_id").agg(*aggs)
    )
    return maintain_aggregate_table(
        workspace, "totals", user_totals_df, ["user_id"], every
    )
