"""Tests that run jobs on small synthetic tables and check hand-computed results."""

import hashlib
import re
from collections import Counter
from datetime import date, datetime
from math import log, nan, sqrt

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from signalmill.cli import JOBS
from signalmill.sources import files
from tests.support import get_sample_data_dir, get_physical_plan

# Columns not listed here are filled with nulls.
TABLES = {
    "ad_creatives": (
        "creative_id ad_id campaign_id advertiser_id app_id app_category",
        [(10, 1, 1, 100, 7, 209), (11, 2, 1, 100, 8, 209), (12, 3, 2, 200, 9, 4)],
    ),
    "user_profiles": (
        "user_id age gender hometown residence feature_line category_preference",
        [
            (
                1,
                25,
                1,
                512,
                1203,
                "uid 1|kw1 5|interest1 9 10 9|kw1 9",
                '{"b": 0.5, "a": "x"}',
            ),
            (2, 0, 2, None, None, None, '{"c": 1'),
        ],
    ),
    "ad_clicks": (
        "click_id label click_time conversion_time creative_id user_id position_id connection_type",
        [
            (1, 1, 17_100000, 17_100130, 10, 1, 5, 1),
            (2, 0, 17_100000, None, 10, 1, 5, 1),
            (3, 0, 18_000030, None, 10, 1, 5, 1),
            (4, 0, 18_090000, None, 12, 2, 6, 1),
            (5, -1, 31_000000, None, 10, 2, 5, 1),
            (6, -1, 31_230000, None, 99, 1, 6, 1),
        ],
    ),
    "app_installs": (
        "user_id app_id app_category install_time",
        [
            (1, 7, 209, None),
            (1, 7, 209, 17_100000),
            (1, 30, None, None),
            (1, 31, 4, 10_000000),
            (3, 7, 209, None),
        ],
    ),
    "loans": (
        "loan_id listing_date target city education marriage_status weblog_1"
        " third_party_1 third_party_3 third_party_4 third_party_5",
        [
            (11, date(2023, 3, 10), 0, " A", "low", "x", 1, 0, 1, 0, 2),
            (12, date(2023, 3, 10), 0, "a", "HIGH", "x", 3, 2, 1, 0, 4),
            (13, date(2023, 3, 12), 1, "b", "low", "x", None, 4, 1, 0, None),
            (14, date(2023, 3, 14), 1, "a", "low", "x", -1, 6, 1, 0, 9),
            (15, date(2023, 3, 20), None, "new", "@", None, 5, 100, 1, 0, nan),
            (16, date(2023, 3, 20), None, None, None, None, None, nan, -1, None, None),
        ],
    ),
    "loan_logs": (
        "loan_id kind event_date op_code op_type changed_field",
        [
            (11, "login", "2023-03-10", 1, 1, None),
            (11, "login", "2023-03-03", 1, 2, None),
            (11, "login", "2023-02-28", 2, 2, None),
            (11, "update", "2023/03/09", None, None, "_MobilePhone"),
            (11, "update", "2023/03/11", None, None, "_IdNumber"),
            (12, "login", "2023-02-30", 1, 1, None),
            (13, "login", "2023-03-08", 1, 1, None),
        ],
    ),
    "products": (
        "product_id title price period_days description",
        [
            (1, "Red Shoe", 1000, 7, "red red shoe"),
            (2, "the red shoe", 1001, 30, "blue shoe"),
        ],
    ),
    "user_actions": (
        "action_id user_id product_id action_time action_type duration amount",
        [
            *[(1, 1, 1, datetime(2024, 1, 30, 10), 1, None, None)] * 2,
            (2, 1, 1, datetime(2024, 1, 31), 4, None, 50),
            (3, 1, 2, datetime(2024, 4, 28, 22, 30), 1, 8, None),
            (4, None, 1, datetime(2024, 4, 29), 4, None, 9),
        ],
    ),
    "reviews": (
        "review_id product_id review_text",
        [(1, 1, "New  York City and New York"), (2, 1, "to New York2")],
    ),
    "model_scores": (
        "instance_id model_name prob label creative_id user_id",
        [
            *[(1, "a", 0.9, 1, 1, 1)] * 2,
            *[(2, "a", 0.6, 0, 1, 2), (3, "a", 0.6, 1, 1, 2), (4, "a", 0.2, 0, 1, 2)],
            *[
                (1, "b", 0.1, 1, 1, 1),
                (2, "b", 0.2, 0, 1, 2),
                (3, "b", 0.3, 1, 1, 2),
                (4, "b", -1, 0, 1, 2),
            ],
        ],
    ),
}

ALL = "true"
MODEL_A = "model_name = 'a'"
FIRST_FIGURE = "feature = 'third_party_1'"
FIRST_CLICK_BUCKETS = Counter(
    int(hashlib.md5(text.encode()).hexdigest(), 16) % 32768
    for text in ["100", "11", "52", "3", "4", "15", "6"]
)


@pytest.fixture(scope="module")
def handful(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("handful")
    for name, (columns, rows) in TABLES.items():
        sample_schema = pq.read_schema(
            f"{get_sample_data_dir('sf0.001')}/{name}.parquet"
        )
        schema = pa.schema([field.with_nullable(True) for field in sample_schema])
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_new_snapshot_reads_only_its_lookback_window(
    spark, handful, tmp_path, monkeypatch
):
    JOBS["targeting_snapshots"](spark, handful, str(tmp_path), end=date(2024, 2, 29))
    plans = []
    monkeypatch.setattr(
        files, "write_parquet", lambda df, *_: plans.append(get_physical_plan(df))
    )
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    JOBS["targeting_snapshots"](spark, handful, str(tmp_path), end=date(2024, 3, 5))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert re.search(
        r"GreaterThanOrEqual\(action_time,2024-01-06.*LessThan\(action_time,2024-03-06",
        *plans,
    )


def test_rerun_with_changed_settings_raises(spark, handful, tmp_path):
    JOBS["score_calibration"](spark, handful, str(tmp_path))
    with pytest.raises(ValueError, match="use a new folder"):
        JOBS["score_calibration"](spark, handful, str(tmp_path), target=0.1)
