"""Tests that the daily feature store updates incrementally, reads only what changed and matches a full recompute."""

import re
from collections import defaultdict
from pathlib import Path

import pytest

from signalmill.plans import ads
from signalmill.sources import files
from tests.support import assert_matches_sql, assert_same_rows, connect_duckdb


class FeatureStoreHarness:
    """Writes one input file per batch and tracks the files read and partitions built by each run."""

    def __init__(self, spark, source: str, root: Path, monkeypatch: pytest.MonkeyPatch):
        self.spark = spark
        self.source = connect_duckdb(source)
        self.inputs = root / "the inputs"
        self.output = root / "out"
        self.opened = set()
        original_write = files.write_parquet

        def write_parquet_spy(df, *args):
            self.opened.update(df.inputFiles())
            original_write(df, *args)

        monkeypatch.setattr(files, "write_parquet", write_parquet_spy)

    def deliver(self, table: str, batch_name: str, sql: str) -> None:
        (self.inputs / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
        self.source.execute(
            f"COPY ({sql}) TO '{self.inputs}/{table}.parquet/{batch_name}.parquet'"
        )

    def deliver_clicks(
        self, day: int, label: str = "label", order: str = "click_id"
    ) -> None:
        clicks_sql = f"SELECT * REPLACE ({label} AS label) FROM ad_clicks WHERE click_time // 1000000 = {day}"
        self.deliver("ad_clicks", f"clicks_{day}", f"{clicks_sql} ORDER BY {order}")

    def run(
        self,
        job=ads.conversion_feature_table,
        tables_dir: str = "features",
        **job_kwargs,
    ):
        """Run the job and return its result and the days built for each table under ``tables_dir``."""
        self.opened.clear()
        existing_partitions = set(self.output.glob(f"{tables_dir}/*/inputs=*"))
        built_days = defaultdict(set)
        result = job(self.spark, str(self.inputs), str(self.output), **job_kwargs)
        for partition_dir in (
            set(self.output.glob(f"{tables_dir}/*/inputs=*")) - existing_partitions
        ):
            built_days[partition_dir.parent.name].add(
                int(partition_dir.name.removeprefix("inputs=").split("_")[0])
            )
        return result, built_days

    def days_opened(self, pattern: str) -> set[int]:
        return {
            int(match[1])
            for path in self.opened
            if (match := re.search(pattern + r"(\d+)", path))
        }


def test_new_day_and_late_labels_rebuild_only_affected_partitions(
    spark, rough, tmp_path, monkeypatch
):
    store = FeatureStoreHarness(spark, rough, tmp_path, monkeypatch)
    store.deliver("ad_creatives", "all", "FROM ad_creatives")
    store.deliver("app_installs", "all", "FROM app_installs")
    store.deliver("ad_clicks", "clicks_0", "FROM ad_clicks WHERE click_time < 25000000")
    for day in range(25, 31):
        store.deliver_clicks(day, label="-1" if day == 28 else "label")
    store.run(test_days=(30, 30))

    store.deliver_clicks(31)
    _, built_days = store.run(train_days=(30, 30))
    assert (
        all(days == {31} for days in built_days.values())
        and "held_apps" not in built_days
    )
    assert store.days_opened("/clicks_") == {30, 31}
    assert store.days_opened("clicks/carried/inputs=") <= {27, 28}
    assert store.days_opened("clicks/daily/inputs=") == {28, 29, 30, 31}

    store.deliver_clicks(28)
    result, built_days = store.run()
    assert built_days == dict.fromkeys(
        ["user_rate", "creative_rate", "app_rate"], {29, 31}
    )
    assert (
        min(store.days_opened("/clicks_")) == 25
        and min(store.days_opened("clicks/daily/inputs=")) == 28
    )
    assert_matches_sql(ads.conversion_feature_table, result, rough)

    store.deliver_clicks(26, order="click_id DESC")
    result, built_days = store.run()
    assert not built_days and store.days_opened("/clicks_") == {26}
    assert_matches_sql(ads.conversion_feature_table, result, rough)


def test_history_rates_update_on_new_days_late_labels_and_changed_creatives(
    spark, rough, tmp_path, monkeypatch
):
    store = FeatureStoreHarness(spark, rough, tmp_path, monkeypatch)
    store.deliver(
        "ad_creatives",
        "all",
        "SELECT * REPLACE (app_id % 2 AS app_id) FROM ad_creatives",
    )
    store.deliver("ad_clicks", "clicks_0", "FROM ad_clicks WHERE click_time < 29000000")
    store.deliver_clicks(29, label="-1")
    store.deliver_clicks(30)
    store.run(ads.history_rates, "rates")

    store.deliver_clicks(31)
    _, built_days = store.run(ads.history_rates, "rates")
    assert built_days == {"by_click": {31}, "by_ad": {31}} and store.days_opened(
        "/clicks_"
    ) == {31}
    assert store.days_opened("counts/daily/inputs=") == {28, 29, 30, 31}

    store.deliver_clicks(29)
    _, built_days = store.run(ads.history_rates, "rates")
    assert built_days == {
        "by_click": {30, 31},
        "by_ad": {30, 31},
    } and store.days_opened("/clicks_") == {29}

    store.deliver("ad_creatives", "all", "FROM ad_creatives")
    result, built_days = store.run(ads.history_rates, "rates")
    assert list(built_days) == ["by_ad"] and not store.days_opened("/clicks_")
    assert_matches_sql(ads.history_rates, result, rough)


def test_history_rates_handle_empty_log_and_clicks_arriving_after_rollup(
    spark, rough, tmp_path, monkeypatch
):
    store = FeatureStoreHarness(spark, rough, tmp_path, monkeypatch)
    job_kwargs = {"key_sets": {"hourly": ["hour"]}, "settling_days": 0}
    store.deliver("ad_creatives", "all", "FROM ad_creatives")
    store.deliver("ad_clicks", "none", "FROM ad_clicks LIMIT 0")
    assert store.run(ads.history_rates, **job_kwargs)[0].isEmpty()
    store.deliver(
        "ad_clicks",
        "first",
        "SELECT unnest([18050000, 19050000])::BIGINT AS click_time, 0 AS label",
    )
    store.run(ads.history_rates, **job_kwargs)
    store.deliver(
        "ad_clicks",
        "late",
        "SELECT unnest([17050000, 20050000])::BIGINT AS click_time, 1 AS label",
    )
    expected = [
        ("hourly", "5", 17 + n, n, min(n, 1), (min(n, 1) + 0.25) / (n + 0.5))
        for n in range(4)
    ]
    assert_same_rows(store.run(ads.history_rates, **job_kwargs)[0], expected)
