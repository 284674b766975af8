"""Day-partitioned tables versioned by their inputs, and incremental running totals across days."""

import json
import threading
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from signalmill.functions.codes import recode
from signalmill.functions.columns import alias_columns
from signalmill.runtime import map_concurrently
from signalmill.sources import files, storage
from signalmill.sources.manifest import digest
from signalmill.sources.workspace import Workspace

# Takes a list of days and returns their rows with an integer ``day`` column.
type DayBuilder = Callable[[list[int]], DataFrame]


def _day_version(day: int, inputs: object) -> str:
    return f"{day}_{digest(inputs)}"


def load_or_build_days(
    workspace: Workspace,
    name: str,
    inputs: Mapping[int, object],
    build: DayBuilder,
    subpartition_cols: Sequence[str] = (),
) -> DataFrame:
    """Load the requested daily partitions of a table, building any that are missing or stale.

    ``inputs`` maps each day to a JSON-serialisable description of everything its rows depend on. A day is stored under
    a digest of that description, which is recorded in full in ``_inputs.json``. Missing days are built in one pass and
    each is published atomically. Changed inputs therefore rebuild only the affected days, and earlier versions are
    retained for existing readers. Each day is further partitioned by ``subpartition_cols``.
    """
    if not inputs:
        return build([]).limit(0)
    spark = workspace.spark
    table_path = workspace.path(name)
    versions = {
        day: _day_version(day, day_inputs) for day, day_inputs in inputs.items()
    }
    existing_partitions = set(storage.list_directory(spark, table_path))
    if missing_days := [
        day for day in inputs if f"inputs={versions[day]}" not in existing_partitions
    ]:
        df = build(missing_days).filter(col("day").isin(missing_days))
        staging_path = workspace.staging()
        versioned_df = df.withColumn(
            "inputs", recode("day", {day: versions[day] for day in missing_days})
        )
        files.write_parquet(
            versioned_df, staging_path, ["inputs", "day", *subpartition_cols]
        )

        def publish_partition(day: int) -> None:
            partition_dir = f"inputs={versions[day]}"
            metadata = {"inputs": inputs[day], "schema": df.schema.jsonValue()}
            storage.write_small_file(
                spark,
                f"{staging_path}/{partition_dir}/_inputs.json",
                json.dumps(metadata),
            )
            storage.publish_directory(
                spark,
                f"{staging_path}/{partition_dir}",
                f"{table_path}/{partition_dir}",
            )

        map_concurrently(spark, publish_partition, missing_days)
    paths = [f"{table_path}/inputs={version}" for version in versions.values()]
    schema = StructType.fromJson(
        json.loads(storage.read_small_file(spark, f"{paths[0]}/_inputs.json"))["schema"]
    )
    return (
        spark.read.schema(schema.add("inputs", "string"))
        .option("basePath", table_path)
        .parquet(*paths)
        .drop("inputs")
    )


class RunningTotals:
    """Incremental per-key aggregates of a log, stored as daily summaries and occasional cumulative snapshots.

    ``summarise`` returns rows of ``keys``, ``day`` and metrics, and ``merge_aggs`` holds the aggregates that merge
    those metrics, such as sums and maxima. ``inputs`` describes each day of the log as in :func:`load_or_build_days`.
    A snapshot is invalidated when any day it covers changes. Reads then fall back to an earlier snapshot and the stored
    daily summaries, so only the changed days of the log are reprocessed.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        inputs: Mapping[int, object],
        summarise: DayBuilder,
        keys: Sequence[str],
        merge_aggs: Mapping[str, Column],
    ):
        self._workspace = workspace
        self._daily = f"{name}/daily"
        self._carried = f"{name}/carried"
        self._inputs = dict(sorted(inputs.items()))
        self._summarise = summarise
        self._keys, self._combine = list(keys), merge_aggs
        self._chained, chain_hash = {}, None
        for day, day_inputs in self._inputs.items():
            self._chained[day] = chain_hash = digest([chain_hash, day, day_inputs])
        existing_snapshots = set(
            storage.list_directory(workspace.spark, workspace.path(self._carried))
        )
        self._valid = [
            day
            for day, chain_hash in self._chained.items()
            if f"inputs={_day_version(day, chain_hash)}" in existing_snapshots
        ]
        self._lock, self._opened = threading.Lock(), {}

    def since(self, start_day: int, end_day: int) -> DataFrame:
        """Return daily summaries from ``start_day`` to ``end_day``, plus rows that aggregate to all earlier history.

        Earlier history comes from the latest valid snapshot before ``start_day``, if any, and the summaries after it.
        """
        snapshot_day = max(
            (day for day in self._valid if day < start_day), default=None
        )
        inputs_by_day = {
            day: day_inputs
            for day, day_inputs in self._inputs.items()
            if day <= end_day and (snapshot_day is None or day > snapshot_day)
        }
        with self._lock:
            if (cache_key := tuple(inputs_by_day)) not in self._opened:
                self._opened[cache_key] = load_or_build_days(
                    self._workspace, self._daily, inputs_by_day, self._summarise
                )
        daily_df = self._opened[cache_key]
        return (
            daily_df
            if snapshot_day is None
            else daily_df.unionByName(self._totals(snapshot_day))
        )

    def through(self, end_day: int) -> DataFrame:
        """Return each key's cumulative metrics up to and including ``end_day``."""
        return (
            self.since(end_day + 1, end_day)
            .groupBy(self._keys)
            .agg(*alias_columns(**self._combine))
        )

    def carry(self, end_day: int) -> None:
        """Snapshot the totals through ``end_day`` for later runs to start from. Use a day that is unlikely to change."""
        if days := [day for day in self._chained if day <= end_day]:
            self._totals(days[-1])

    def _totals(self, day: int) -> DataFrame:
        def build_snapshot(_: list[int]) -> DataFrame:
            return self.through(day).withColumn("day", lit(day))

        return load_or_build_days(
            self._workspace, self._carried, {day: self._chained[day]}, build_snapshot
        )
