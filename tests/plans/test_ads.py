"""Tests for ad jobs that cannot be expressed in SQL, and for the outputs that ad jobs persist."""

import re

import numpy as np
import pandas as pd
import pytest

from signalmill.functions.hashing import random_choice
from signalmill.plans import ads
from signalmill.sources.storage import materialize
from tests.support import (
    assert_same_rows,
    auc,
    log_loss,
    query,
    read_lines,
    read_report,
    collect_rows,
    create_data_variant,
)

FLIP_LABELS_SQL_TEMPLATE = "SELECT * REPLACE (if(label IN (0, 1) AND ({}), 1 - label, label) AS label) FROM ad_clicks"
FLIP_LATE_LABELS_SQL = FLIP_LABELS_SQL_TEMPLATE.format("click_time >= 30000000")


def get_day_30_scores(data_dir: str, scores_df) -> pd.DataFrame:
    labels = query(
        data_dir,
        "SELECT click_id, label FROM ad_clicks WHERE click_time // 1000000 = 30",
    )
    scored = labels.merge(scores_df.toPandas(), how="left", validate="1:1")
    assert scored.prob.between(0, 1).all()
    return scored


def test_ingest_indexes_valid_clicks_and_is_idempotent(spark, tmp_path):
    header_suffix = "creative_id,user_id,position_id,site_set,position_type,connection_type,telecoms_operator"
    inputs = {
        "train": [
            "click_id,label,click_time,conversion_time," + header_suffix,
            "9,0,17000001,",
            "3,1,18010203,18010203",
            "4,1,18000000,",
            "5,0,16000000,",
            "6,0,17000060,",
            "7,5,17000000,",
            "8,0,noon,",
        ],
        "test": ["click_id,label,click_time," + header_suffix, "1,-1,31000000"],
    }
    for name, lines in inputs.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "clicks.csv").write_text("\n".join(lines))
    expected = [
        (3, "ok", 0),
        (9, "ok", 1),
        (1, "ok", 2),
        (4, "bad_conversion", None),
        (5, "early", None),
        (6, "bad_time", None),
        (7, "bad_label", None),
        (8, "bad_time", None),
    ]
    for _ in range(2):
        result_df = ads.click_log_ingest(spark, str(tmp_path), str(tmp_path / "out"))
        assert_same_rows(
            result_df.select("click_id", "status", "global_index"), expected
        )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out/clicks")).select("split", "day"),
        [("train", 17), ("train", 18), ("test", 31)],
    )


def test_history_rates_writes_only_new_day_partitions(spark, rough, tmp_path):
    early_data_dir = create_data_variant(
        rough,
        tmp_path / "early",
        ad_clicks="FROM ad_clicks WHERE click_time < 30000000",
    )
    ads.history_rates(spark, early_data_dir, str(tmp_path / "out"))
    existing_files = set((tmp_path / "out/rates").rglob("*.parquet"))
    assert_same_rows(
        ads.history_rates(spark, rough, str(tmp_path / "out")),
        ads.history_rates(spark, rough),
    )
    assert {
        file.parts[-3]
        for file in existing_files ^ set((tmp_path / "out/rates").rglob("*.parquet"))
    } == {
        "day=30",
        "day=31",
    }


def test_feature_store_reuses_partitions_across_day_ranges(spark, rough, tmp_path):
    first_df = ads.conversion_feature_table(
        spark, rough, str(tmp_path), train_days=(28, 28)
    )
    existing_files = set((tmp_path / "features").rglob("*.parquet"))
    second_df = ads.conversion_feature_table(
        spark, rough, str(tmp_path), train_days=(28, 29)
    )
    assert {
        file.parent.name
        for file in existing_files ^ set((tmp_path / "features").rglob("*.parquet"))
    } == {"day=29"}
    assert set(collect_rows(first_df)) < set(collect_rows(second_df))


def test_stratified_split_is_exact_per_label_and_determined_by_seed(
    spark, rough, tmp_path
):
    splits_df = ads.label_stratified_split(spark, rough, str(tmp_path / "out"))
    expected = {}
    for label, count in query(
        rough, "SELECT label, count(*) FROM ad_clicks WHERE label IN (0, 1) GROUP BY 1"
    ).values:
        test_size = 3 * count // 10
        valid_size = (count - test_size) // 5
        expected |= {
            ("test", label): test_size,
            ("valid", label): valid_size,
            ("train", label): count - test_size - valid_size,
        }
    assert splits_df.toPandas().value_counts(["split", "label"]).to_dict() == expected
    assert {
        (row["split"], row["label"]): row["clicks"]
        for row in read_report(tmp_path / "out", "sizes")
    } == expected
    reversed_data_dir = create_data_variant(
        rough,
        tmp_path / "in",
        ad_clicks="FROM ad_clicks WHERE label IN (0, 1) ORDER BY click_id DESC",
    )
    assert_same_rows(splits_df, ads.label_stratified_split(spark, reversed_data_dir))
    assert set(collect_rows(splits_df)) != set(
        collect_rows(ads.label_stratified_split(spark, rough, seed=1))
    )


def test_exported_lines_are_sorted_by_click_id(spark, rough, tmp_path):
    lines = (
        ads.conversion_field_export(spark, rough, str(tmp_path))
        .toPandas()
        .sort_values("click_id")
    )
    for split in ("train", "test"):
        assert read_lines(tmp_path / split) == lines.line[lines.split == split].tolist()


@pytest.mark.parametrize(
    "tables", ["rough", "data"], ids=["stopped at the limit", "converged"]
)
def test_slot_prior_matches_reference_fixed_point_iteration(spark, request, tables):
    slots = ads.bayesian_smoothed_rates(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    success_offsets, failure_offsets, click_offsets = (
        np.concatenate([np.arange(count) for count in counts])
        for counts in (
            slots.conversions,
            slots.clicks - slots.conversions,
            slots.clicks,
        )
    )
    alpha = beta = 1.0
    for _ in range(10_000):
        denominator = (1 / (click_offsets + alpha + beta)).sum()
        next_params = (
            alpha * (1 / (success_offsets + alpha)).sum() / denominator,
            beta * (1 / (failure_offsets + beta)).sum() / denominator,
        )
        if max(abs(next_params[0] - alpha), abs(next_params[1] - beta)) < 1e-8:
            break
        alpha, beta = next_params
    assert (slots.alpha[0], slots.beta[0]) == pytest.approx((alpha, beta), rel=1e-8)
    assert np.allclose(
        slots.rate, (slots.conversions + alpha) / (slots.clicks + alpha + beta)
    )


def test_click_samples_have_exact_sizes_and_ignore_row_order(spark, rough, tmp_path):
    result_df = ads.stratified_click_sample(spark, rough, str(tmp_path / "out"))
    clicks = result_df.toPandas()
    strata = clicks.groupby(["day", "label"]).in_stratified
    assert strata.sum().tolist() == (strata.size() * 33 // 100).tolist()
    label_counts = clicks.label.value_counts()
    assert clicks.groupby("label").in_downsampled.sum().tolist() == [
        label_counts[0] // 5,
        label_counts[1],
    ]
    assert np.allclose(
        clicks.class_weight, 1 - clicks.label.map(label_counts) / len(clicks)
    )
    assert set(pd.read_parquet(tmp_path / "out/stratified").click_id) == set(
        clicks.click_id[clicks.in_stratified]
    )
    reversed_data_dir = create_data_variant(
        rough, tmp_path / "backwards", ad_clicks="FROM ad_clicks ORDER BY click_id DESC"
    )
    assert_same_rows(result_df, ads.stratified_click_sample(spark, reversed_data_dir))
