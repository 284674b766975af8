"""Structured Streaming jobs that incrementally update tables as Parquet files arrive in a directory.

Arbitrarily late data is accepted, so watermarks cannot be used to finalize groups. Results with time-based keys are
stored in a :class:`signalmill.sources.keyed_table.KeyedTable`, and those with random keys in Spark's state store. Each
micro-batch is applied exactly once. To resume a job, rerun it with the same output directory.
"""

from signalmill.streaming.actions import stream_user_totals
from signalmill.streaming.bids import stream_bid_click_join
from signalmill.streaming.clicks import (
    stream_click_bursts,
    stream_trailing_installs,
    stream_user_hour_counts,
)

__all__ = [
    "stream_bid_click_join",
    "stream_click_bursts",
    "stream_trailing_installs",
    "stream_user_hour_counts",
    "stream_user_totals",
]
