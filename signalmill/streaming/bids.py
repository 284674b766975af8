"""Streaming job that labels bid requests with wins and clicks from the ad exchange log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, when

from signalmill.functions.columns import alias_columns
from signalmill.plans.bidding.requests import (
    CLICK,
    HEADER_SCHEMA,
    REQUEST,
    WIN,
    has_request_id,
    parse_lines,
)
from signalmill.sources.workspace import Workspace
from signalmill.streaming.runner import (
    FILES_PER_BATCH,
    read_file_stream,
    maintain_aggregate_table,
    start_stream,
)


def stream_bid_click_join(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain each bid request's win status and click count, writing invalid lines to ``quarantine``.

    The join is implemented as an aggregation by request ID, so events may arrive out of order. Win and click notices
    are stored in the table but excluded from the result until the matching request arrives.
    """
    workspace = Workspace.open(spark, "stream_bid_click_join", output_dir)
    log_df = read_file_stream(spark, input_dir, "bid_log", files_per_batch)
    parsed_df = parse_lines(log_df, HEADER_SCHEMA)
    event_type = col("flag")
    received_at = col("received_at")
    aggs = alias_columns(
        requested_at=F.min(when(event_type == REQUEST, received_at)),
        won=bool_or(event_type == WIN),
        clicks=count_if(event_type == CLICK),
        first_click_at=F.min(when(event_type == CLICK, received_at)),
    )
    requests_df = (
        parsed_df.filter(has_request_id() & event_type.isin(REQUEST, WIN, CLICK))
        .groupBy("bid")
        .agg(*aggs)
    )

    def write_quarantine(batch_df: DataFrame, batch_id: int) -> None:
        workspace.table(f"quarantine/batch={batch_id}", batch_df)

    invalid_df = parsed_df.filter(~has_request_id()).select(*log_df.columns)
    quarantine_query = start_stream(
        invalid_df, workspace.path("checkpoints/quarantine"), write_quarantine, every
    )
    return maintain_aggregate_table(
        workspace, "requests", requests_df, ["bid"], every, [quarantine_query]
    ).dropna(subset=["requested_at"])
