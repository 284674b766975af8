"""Tests that sliced windows and salted joins split hot keys and exactly match standard windows and joins."""

import random

import pytest
from pyspark.sql.functions import col, sha1, spark_partition_id, when

from signalmill.operators import ordered
from signalmill.operators.ordered import OrderedGroups, number_rows, top_k
from signalmill.operators.skew import KeyProfile, skew_join, skew_join_all
from tests.support import assert_same_rows, get_physical_plan

SCHEMA = "key string, time int, id int, part int, value int"


def make_skewed_rows(seed: int) -> list[tuple]:
    """Generate rows with two hot keys (one of them null), many tied timestamps and long runs of null values."""
    rng = random.Random(seed)
    rows = []
    for row_id in range(400):
        key = rng.choice(["hot", "hot", None, f"cold {rng.randrange(40)}"])
        time = rng.choice([10, rng.randrange(30)])
        value = None if 12 < time < 22 or rng.random() < 0.4 else rng.randrange(-5, 50)
        rows.append((key, time, row_id, rng.choice([0, 1, None]), value))
    return rows


def reference_scan(rows: list[tuple], within_part: bool) -> list[tuple]:
    def get_non_null_values(records: list[tuple]) -> list[int]:
        return [record[4] for record in records if record[4] is not None]

    results = []
    for row in rows:
        group = sorted(
            (r for r in rows if r[0] == row[0] and (not within_part or r[3] == row[3])),
            key=lambda r: r[1:3],
        )
        index = group.index(row)
        group_values = get_non_null_values(group)
        preceding_values = get_non_null_values(group[:index])
        running_values = get_non_null_values(group[: index + 1])
        padded_ids = [None, *[record[2] for record in group], None]
        group_aggs = (
            len(group),
            sum(group_values),
            min(group_values, default=None),
            max(group_values, default=None),
        )
        running_aggs = (
            index,
            sum(running_values),
            sum(preceding_values),
            max(preceding_values, default=None),
            sum(get_non_null_values([r for r in group if r[1] < row[1]])),
        )
        fills_and_offsets = (
            [None, *running_values][-1],
            [*get_non_null_values(group[index:]), None][0],
            padded_ids[index],
            padded_ids[index + 2],
        )
        results.append((*row, *group_aggs, *running_aggs, *fills_and_offsets))
    return results


def scan(rows, within_part: bool):
    measures = [
        ordered.group_size(),
        ordered.group_sum("value"),
        ordered.group_min("value"),
        ordered.group_max("value"),
        ordered.row_index(),
        ordered.running_sum("value"),
        ordered.sum_before("value"),
        ordered.max_before("value"),
        ordered.sum_strictly_earlier("value"),
        ordered.fill_forward("value"),
        ordered.fill_backward("value"),
        ordered.lag_value("id"),
        ordered.lead_value("id"),
    ]
    named_measures = {
        f"m{index}": m.within("part") if within_part else m
        for index, m in enumerate(measures)
    }
    return OrderedGroups.of(rows, ["key"], ["time", "id"]).scan(**named_measures).rows


@pytest.mark.parametrize(("seed", "within_part"), [(1, False), (2, False), (3, True)])
def test_sliced_scan_matches_reference(table, at_scale, seed, within_part):
    result_df = scan(table(SCHEMA, make_skewed_rows(seed)), within_part)
    assert "_slice" in get_physical_plan(result_df)
    assert_same_rows(result_df, reference_scan(make_skewed_rows(seed), within_part))


def test_slice_boundaries_are_independent_across_keys(table, at_scale):
    """The first key's last timestamp and the third key's first timestamp fall inside slices of the second key."""
    times = {"a": [3] * 600, "b": range(600), "c": [596] * 600}
    rows = [
        (key, time, index, None, None)
        for key in times
        for index, time in enumerate(times[key])
    ]
    numbered_df = number_rows(table(SCHEMA, rows), ["key"], ["time", "id"], "number")
    assert numbered_df.where("number != id").isEmpty()


def test_scan_without_hot_keys_uses_single_shuffle(table):
    result_df = scan(table(SCHEMA, make_skewed_rows(1)), within_part=False)
    assert get_physical_plan(result_df).count("Exchange") == 1
    assert_same_rows(result_df, reference_scan(make_skewed_rows(1), within_part=False))


def test_global_row_numbering_is_distributed_across_partitions(spark, at_scale):
    rows = spark.range(0, 400_000, 1, 4).select(
        (col("id") * 7919 % 400_000).alias("id"),
        sha1(col("id").cast("string")).alias("load"),
    )
    numbered = (
        number_rows(rows, [], ["id"], "number")
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert (numbered.number == numbered.id).all()
    assert numbered.task.value_counts().max() < len(numbered) / 3


def test_plan_stays_small_with_thousands_of_slices(spark, at_scale):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "500")
    try:
        rows = spark.range(0, 20_000, 1, 2).selectExpr("id", "id % 2 as key")
        groups = OrderedGroups.of(rows, ["key"], ["id"]).scan(place=ordered.row_index())
        mismatched_df = groups.scan(before=ordered.lag_value("place")).rows.where(
            "before != id div 2 - 1"
        )
        assert (
            len(get_physical_plan(mismatched_df)) < 500_000
            and mismatched_df.count() == 0
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.initialPartitionNum")


def test_key_profile_detects_only_hot_keys(spark, at_scale):
    rows = spark.range(90_000).select(
        when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("key")
    )
    assert list(KeyProfile(rows, ["key"]).hot_keys(["key"])) == [(-1,)]


@pytest.mark.parametrize(
    ("how", "null_safe"),
    [
        ("left", False),
        ("left", True),
        ("inner", False),
        ("semi", True),
        ("anti", False),
    ],
)
def test_salted_join_matches_standard_join(table, at_scale, how, null_safe):
    rows = table(SCHEMA, make_skewed_rows(4))
    right_df = table(
        "key string, extra int",
        [("hot", 1), ("hot", 2), (None, 3), ("cold 1", 4), ("absent", 5)],
    )
    result_df = skew_join(rows, right_df, ["key"], how, null_safe=null_safe)
    assert "_salt" in get_physical_plan(result_df)
    join_condition = (
        rows.key.eqNullSafe(right_df.key) if null_safe else rows.key == right_df.key
    )
    assert_same_rows(
        result_df, rows.join(right_df, join_condition, how).drop(right_df.key)
    )


def test_joins_on_same_keys_shuffle_left_side_once(table, at_scale):
    right_dfs = [table(f"key string, {name} int", [("hot", 1)]) for name in "abc"]
    plan = get_physical_plan(
        skew_join_all(table(SCHEMA, make_skewed_rows(4)), right_dfs, ["key"])
    )
    assert "_salt" in plan and plan.count("Exchange") == 1 + len(right_dfs)


def test_top_k_applies_partial_limit_before_shuffle(table):
    top_df = top_k(table(SCHEMA, make_skewed_rows(5)), ["key"], ["time", "id"], 2)
    assert "Partial" in get_physical_plan(top_df)
    assert top_df.where("key = 'hot'").count() == 2
