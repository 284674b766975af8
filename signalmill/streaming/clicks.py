"""Streaming aggregates of ad clicks and app installs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lit, nvl, sequence

from signalmill.functions.columns import alias_columns
from signalmill.functions.numeric import indicator
from signalmill.functions.times import packed_day, packed_hour, packed_seconds
from signalmill.operators.events import merge_intervals
from signalmill.plans.ads.behaviour import BURST_GAP_SECONDS
from signalmill.runtime import cached
from signalmill.sources.keyed_table import BUCKETS, KeyedTable, hash_buckets
from signalmill.sources.workspace import Workspace
from signalmill.streaming.runner import FILES_PER_BATCH, run_file_stream


def _click_count_columns() -> list:
    return alias_columns(clicks=lit(1), conversions=indicator(col("label") == 1))


def stream_user_hour_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain hourly clicks, conversions and last click time per user. Late clicks update their event-time hour."""
    workspace = Workspace.open(spark, "stream_user_hour_counts", output_dir)
    schema = "user_id bigint, day int, hour int, clicks bigint, conversions bigint, last_click_time bigint"
    hourly_table = KeyedTable(
        workspace, "hours", schema, ["day", "hour", "user_id"], col("day")
    )
    aggs = {
        "clicks": F.sum("clicks"),
        "conversions": F.sum("conversions"),
        "last_click_time": F.max("last_click_time"),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        time_cols = alias_columns(
            day=packed_day("click_time"),
            hour=packed_hour("click_time"),
            last_click_time="click_time",
        )
        clicks_df = batch_df.select("user_id", *time_cols, *_click_count_columns())
        hourly_table.merge(batch_id, clicks_df, aggs)

    run_file_stream(
        workspace, input_dir, "ad_clicks", process_batch, files_per_batch, every
    )
    return hourly_table.read()


def stream_trailing_installs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    span_days: int = 7,
) -> DataFrame:
    """Maintain trailing install counts per app and day. Each install counts toward the next ``span_days`` days."""
    workspace = Workspace.open(
        spark, "stream_trailing_installs", output_dir, span_days=span_days
    )
    installs_table = KeyedTable(
        workspace,
        "days",
        "app_id bigint, day int, installs bigint",
        ["day", "app_id"],
        col("day"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_df = (
            batch_df.dropna(subset=["install_time"])
            .groupBy("app_id", packed_day("install_time").alias("day"))
            .count()
        )
        following_days = explode(sequence(col("day") + 1, col("day") + span_days))
        installs_table.merge(
            batch_id,
            daily_df.select(
                "app_id", *alias_columns(day=following_days, installs="count")
            ),
            {"installs": F.sum("installs")},
        )

    run_file_stream(
        workspace, input_dir, "app_installs", process_batch, files_per_batch, every
    )
    return installs_table.read()


def stream_click_bursts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    max_gap: int = BURST_GAP_SECONDS,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Sessionize each user's clicks into bursts and return the bursts with at least two clicks.

    A late click can extend a burst or merge two bursts; superseded bursts are deleted in the same batch.
    Single clicks are also stored, since they may become part of a burst later.
    """
    workspace = Workspace.open(
        spark, "stream_click_bursts", output_dir, max_gap=max_gap, buckets=buckets
    )
    schema = "user_id bigint, start_second bigint, end_second bigint, clicks bigint, conversions bigint"
    bursts_table = KeyedTable(
        workspace,
        "bursts",
        schema,
        ["start_second", "user_id"],
        hash_buckets(["user_id"], buckets),
    )

    def build_changes(existing_df: DataFrame, clicks_df: DataFrame) -> DataFrame:
        interval_cols = ("start_second", "end_second")
        count_cols = ["clicks", "conversions"]
        merged_df = merge_intervals(
            existing_df.unionByName(clicks_df),
            ["user_id"],
            interval_cols,
            max_gap,
            count_cols,
        )
        previous_df = existing_df.select(
            *bursts_table.keys,
            *alias_columns(former_clicks="clicks", former_end="end_second")
        )
        changed_df = merged_df.join(previous_df, bursts_table.keys, "full").filter(
            ~col("clicks").eqNullSafe(col("former_clicks"))
        )
        return changed_df.withColumns(
            {
                "_deleted": isnull("clicks"),
                "end_second": nvl("end_second", "former_end"),
            }
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        click_second = packed_seconds("click_time")
        clicks_df = batch_df.select(
            "user_id",
            *alias_columns(start_second=click_second, end_second=click_second),
            *_click_count_columns()
        )
        lower_bound, upper_bound = map(
            lit,
            batch_df.agg(
                F.min(click_second) - max_gap, F.max(click_second) + max_gap
            ).first(),
        )
        # Bursts only grow and tombstones keep their end time, so files containing only old bursts can be skipped.
        overlaps_batch = (col("end_second") >= lower_bound) & (
            col("start_second") <= upper_bound
        )
        with cached(
            bursts_table.read(clicks_df.select("user_id").distinct(), overlaps_batch)
        ) as existing_df:
            bursts_table.apply(batch_id, lambda: build_changes(existing_df, clicks_df))

    run_file_stream(
        workspace, input_dir, "ad_clicks", process_batch, files_per_batch, every
    )
    return bursts_table.read().filter(col("clicks") > 1)
