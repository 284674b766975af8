"""Tests that streaming jobs handle late and duplicate rows and give exactly-once results when a batch is replayed."""

import os
from datetime import datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from signalmill import streaming
from signalmill.plans import recommend
from signalmill.sources.change_log import ChangeLog
from signalmill.sources.keyed_table import KeyedTable
from signalmill.streaming.runner import STATE_SETTINGS
from tests.support import assert_same_rows

CLICKS_SCHEMA = "user_id bigint, click_time bigint, label int"


def timestamp_at_hour(hour: int) -> datetime:
    return datetime(2024, 3, 10, hour)


@pytest.fixture
def replay(spark, table, tmp_path: Path, monkeypatch):
    """Return a function that runs a streaming job over two or three batches, forcing a replay of the second.

    The job fails once, after the second batch is written to the sink but before it is committed to the checkpoint.
    """

    def run(
        job,
        schema: str,
        first_batch: list[tuple],
        second_batch: list[tuple],
        third_batch: list[tuple] | None = None,
    ):
        paths = str(tmp_path / "in"), str(tmp_path / "out")
        table(schema, first_batch).write.parquet(f"{paths[0]}/first")
        job(spark, *paths)
        table(schema, second_batch).write.parquet(f"{paths[0]}/second")

        def inject_failure(write):
            def write_then_fail(*args):
                write(*args)
                raise OSError("lost the cluster")

            return write_then_fail

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="lost the cluster"
        ):
            patch.setattr(KeyedTable, "apply", inject_failure(KeyedTable.apply))
            patch.setattr(ChangeLog, "append", inject_failure(ChangeLog.append))
            job(spark, *paths)
        if third_batch:
            table(schema, third_batch).write.parquet(f"{paths[0]}/third")
        return job(spark, *paths)

    return run


def test_late_click_is_counted_in_its_event_time_hour(replay):
    hourly_counts_df = replay(
        streaming.stream_user_hour_counts,
        CLICKS_SCHEMA,
        [(1, 17013000, 1), (1, 30000000, 0)],
        [(1, 17010000, 0)] * 2,
    )
    assert_same_rows(
        hourly_counts_df, [(1, 17, 1, 3, 1, 17013000), (1, 30, 0, 1, 0, 30000000)]
    )


def test_install_is_counted_on_following_seven_days(replay):
    trailing_installs_df = replay(
        streaming.stream_trailing_installs,
        "app_id bigint, install_time bigint",
        [(1, 5000000), (1, None)],
        [(1, 1000000)],
    )
    assert_same_rows(
        trailing_installs_df, [(1, day, 1 + (6 <= day <= 8)) for day in range(2, 13)]
    )


def test_late_click_merges_two_bursts(replay):
    first_batch = [
        (1, 17235600, 0),
        (1, 17235700, 1),
        (1, 18000300, 0),
        (1, 18000400, 0),
        (2, 18000000, 0),
        (3, 18000000, 0),
    ]
    bursts_df = replay(
        streaming.stream_click_bursts,
        CLICKS_SCHEMA,
        first_batch,
        [(1, 18000000, 0), (2, 17235900, 0), (3, 18000301, 0)],
    )
    midnight = 18 * 86_400
    assert_same_rows(
        bursts_df,
        [(1, midnight - 240, midnight + 240, 5, 1), (2, midnight - 60, midnight, 2, 0)],
    )


def test_joins_notices_that_arrive_before_their_bid_request(spark, replay, tmp_path):
    # Synthetic log lines, one of them intentionally malformed.
    format_line = '{{"flag":"{}","bid":"{}"}}'.format
    first_batch = [
        (timestamp_at_hour(3), format_line("ClickNotice", "a")),
        (timestamp_at_hour(1), format_line("WinNotice", "orphan")),
        (timestamp_at_hour(1), "{"),
    ]
    second_batch = [
        (timestamp_at_hour(4), format_line("bidRequestDate", "a")),
        (timestamp_at_hour(2), format_line("ClickNotice", "a")),
        (timestamp_at_hour(5), None),
    ]
    requests_df = replay(
        streaming.stream_bid_click_join,
        "received_at timestamp_ntz, line string",
        first_batch,
        second_batch,
    )
    assert_same_rows(
        requests_df, [("a", timestamp_at_hour(4), False, 2, timestamp_at_hour(2))]
    )
    assert spark.read.parquet(str(tmp_path / "out/quarantine")).count() == 2


def test_redelivered_action_is_deduplicated(replay):
    schema = "action_id bigint, user_id bigint, product_id bigint, action_time timestamp_ntz, action_type int, amount double"
    purchase = (1, 7, 50, timestamp_at_hour(5), 4, 10.0)
    first_batch = [purchase, (2, 7, None, timestamp_at_hour(5), 1, None)]
    second_batch = [
        purchase,
        (3, 7, 51, timestamp_at_hour(2), 4, float("nan")),
        (4, None, 1, timestamp_at_hour(9), 4, 1.0),
    ]
    assert_same_rows(
        replay(streaming.stream_user_totals, schema, first_batch, second_batch),
        [(7, 3, 2, 10.0, timestamp_at_hour(2), timestamp_at_hour(5), None)],
    )


def test_state_from_replayed_batch_carries_over_to_next_batch(spark, replay):
    schema = "review_id bigint, user_id bigint, product_id bigint, rating double, review_time bigint"
    reviews = [(1, 7, 9, 1.0, 10), (2, 7, 9, 2.0, 30), (3, 7, 9, 3.0, 20)]
    ratings_df = replay(
        recommend.latest_rating_merge, schema, reviews[:1], reviews[1:2], reviews
    )
    assert_same_rows(ratings_df, [(7, 9, 2, 2.0, 30, 3)])
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_bytes_read_for_random_key_batch_do_not_grow_with_table_size(
    spark, tmp_path, monkeypatch
):
    io_stats_path = Path(f"/proc/{spark._jvm.ProcessHandle.current().pid()}/io")
    if not io_stats_path.exists():
        pytest.skip("needs the operating system's count of bytes read")
    rng = np.random.default_rng(0)
    batches = []
    existing_user_ids = np.empty(0, np.int64)
    (tmp_path / "in").mkdir()
    # Mix batches of new users with update batches of 1,000 random existing users. The first update batch is a warm-up.
    for batch_id, num_new_users in enumerate([30_000, 0, 0, 270_000, 0]):
        user_ids = (
            rng.integers(2**62, size=num_new_users)
            if num_new_users
            else rng.choice(existing_user_ids, 1000, replace=False)
        )
        existing_user_ids = np.union1d(existing_user_ids, user_ids)
        reviews_pdf = pd.DataFrame(
            {"review_id": rng.integers(2**62, size=len(user_ids)), "user_id": user_ids}
        )
        batches.append(
            reviews_pdf.assign(product_id=1, rating=3.0, review_time=batch_id)
        )
        batches[-1].to_parquet(tmp_path / "in" / f"{batch_id}.parquet")
        os.utime(tmp_path / "in" / f"{batch_id}.parquet", (batch_id + 1, batch_id + 1))
    original_append, bytes_read = ChangeLog.append, []

    def instrumented_append(*args):
        bytes_before = int(io_stats_path.read_text().split()[1])
        original_append(*args)
        bytes_read.append(int(io_stats_path.read_text().split()[1]) - bytes_before)

    monkeypatch.setattr(ChangeLog, "append", instrumented_append)
    ratings_df = recommend.latest_rating_merge(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), files_per_batch=1
    )
    assert ratings_df.selectExpr("count(*)", "sum(reviews)").first() == (
        300_000,
        303_000,
    )
    assert (
        bytes_read[4] < 1.05 * bytes_read[2] and bytes_read[3] > 2 * bytes_read[2]
    ), bytes_read
    assert len(pd.read_parquet(tmp_path / "out/ratings" / f"{4:012}-{4:012}")) == 1000
