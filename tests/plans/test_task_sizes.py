"""Tests that sort tasks stay bounded in size as a log grows, regardless of the session's shuffle partition count."""

import re

import pytest

from signalmill.operators import skew
from signalmill.operators.joins import left_join_tables
from tests.support import assert_same_rows, get_physical_plan, query


@pytest.fixture
def small_tasks(rough, monkeypatch):
    """Lower the target rows per task so that the click log spans twenty tasks."""
    monkeypatch.setattr(skew, "TASK_ROWS", len(query(rough, "FROM ad_clicks")) // 20)
    monkeypatch.setattr(skew, "parallelism", lambda _: 1)


def test_large_join_does_not_shuffle_broadcast_columns(spark, at_scale, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 100)
    monkeypatch.setattr(skew, "parallelism", lambda _: 1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    base_df = spark.range(2000).selectExpr("id", "id % 3 as kind")
    small_df = spark.range(2).selectExpr("id as kind", "id + 7 as rate")
    large_df = spark.range(1, 2000).selectExpr("id + 1 as id", "-id as gap")
    joined_df = left_join_tables(
        base_df, [(["kind"], small_df), (["id"], large_df)], "id"
    )
    plan = get_physical_plan(joined_df)
    assert plan.index("BroadcastHashJoin") < plan.index("SortMergeJoin")
    assert re.findall(r"hashpartitioning\(id[^)]*, (\d+)\)", plan) == ["20", "20"]
    assert joined_df.columns == ["id", "kind", "rate", "gap"]
    assert_same_rows(
        joined_df,
        [
            (n, n % 3, [7, 8, None][n % 3], 1 - n if n > 1 else None)
            for n in range(2000)
        ],
    )
