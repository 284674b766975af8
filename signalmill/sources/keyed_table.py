"""A Parquet table that applies batches of upserts and deletes with exactly-once semantics."""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from signalmill.functions.columns import alias_columns
from signalmill.functions.hashing import random_below
from signalmill.runtime import collect_bounded, create_local_dataframe
from signalmill.sources import storage
from signalmill.sources.workspace import Rows, Workspace, resolve

BUCKETS = 16
MAX_PARTITIONS = 100_000
# Compaction skips a run while it is more than this many times the combined size of all newer runs.
COMPACTION_TIER_RATIO = 2


def hash_buckets(keys: Sequence[str], buckets: int = BUCKETS) -> Column:
    """Return a hash partitioning expression, for keys that arrive in no particular order."""
    return random_below(
        buckets, "partition", *[col(key).cast("string") for key in keys]
    )


def count_runs_to_keep(sizes: Sequence[int]) -> int:
    """Given run sizes from oldest to newest, return how many of the oldest runs to exclude from compaction."""
    return next(
        (
            i
            for i, size in enumerate(sizes)
            if size <= COMPACTION_TIER_RATIO * sum(sizes[i + 1 :])
        ),
        len(sizes),
    )


class KeyedTable:
    """A partitioned merge-on-read table with one current row per key, stored as one change set directory per batch.

    Each batch writes only its changed rows under its batch ID, so writes are idempotent and a failed write leaves the
    table unchanged. A batch reads only the partitions containing its keys. ``partition_expr`` is an integer expression
    over the key columns, such as a day or :func:`hash_buckets`, and must not change for an existing table.

    Each partition is a list of *runs* sorted by key. Every ``compact_every`` batches, size-tiered compaction merges
    the new runs with older runs that are not much larger and writes an index of the active runs. As a result, small
    batches never trigger a rewrite of a large table, and both the rewrites per row and the runs opened per read grow
    logarithmically. Directories no longer referenced by the index are not deleted automatically.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        schema: str,
        keys: Sequence[str],
        partition_expr: Column | None = None,
        compact_every: int = 16,
    ):
        self._workspace = workspace
        self._name = name
        self._partition = (
            hash_buckets(keys) if partition_expr is None else partition_expr
        ).alias("part")
        self._compact_every = compact_every
        self._stored_schema = f"{schema}, _version bigint, _deleted boolean"
        self._fields = StructType.fromDDL(schema)
        self.keys = list(keys)

    def read(
        self, keys_df: DataFrame | None = None, predicate: Column | None = None
    ) -> DataFrame:
        """Return the current rows, optionally semi-joined with ``keys_df`` on all of its columns.

        ``keys_df`` must include the columns used by the partition expression. ``predicate`` is pushed down to the
        scan for data skipping. Both filters are applied before versions are resolved, so once they match a row they
        must also match all later versions of its key.
        """
        runs = self._runs()
        if keys_df is not None:
            partitions = collect_bounded(
                keys_df.select(self._partition).distinct(), MAX_PARTITIONS, "partitions"
            )
            runs = {
                part: runs[part] for part in (f"part={row.part}" for row in partitions)
            }
        df = self._scan(
            [f"{folder}/{part}" for part, folders in runs.items() for folder in folders]
        )
        df = df if predicate is None else df.filter(predicate)
        return self._current(
            df if keys_df is None else df.join(keys_df, keys_df.columns, "semi")
        )

    def apply(self, batch_id: object, changes: Rows) -> DataFrame:
        """Commit a batch of changes unless it is already committed, and return its upserted rows from storage.

        A row with ``_deleted`` set to true deletes its key.
        """
        batch_dirs = self._folders("changes")
        batch_dir = next(
            (name for name in batch_dirs if name.split("-", 1)[1] == str(batch_id)),
            None,
        )
        if batch_dir is None:
            version = _parse_version(batch_dirs[-1]) + 1 if batch_dirs else 1
            batch_dir = f"{version:012}-{batch_id}"
            versioned_df = self._stamped(resolve(changes), version)
            self._workspace.output(
                f"{self._name}/changes/{batch_dir}",
                lambda folder: self._write(versioned_df, folder),
            )
            if version - self._indexed_version() >= self._compact_every:
                self._compact(version)
        return (
            self._scan([f"changes/{batch_dir}"])
            .filter("not _deleted")
            .select(self._fields.names)
        )

    def merge(
        self,
        batch_id: object,
        df: DataFrame,
        aggs: Mapping[str, Column],
        predicate: Column | None = None,
    ) -> None:
        """Upsert a batch using aggregates that can be reapplied to their partial results, such as sum and max.

        ``df`` must have the table's columns and may contain multiple rows per key.
        """

        def aggregate_by_key(input_df: DataFrame) -> DataFrame:
            return input_df.groupBy(*self.keys).agg(*alias_columns(**aggs))

        def build_changes() -> DataFrame:
            batch_agg_df = aggregate_by_key(df)
            return aggregate_by_key(
                batch_agg_df.unionByName(
                    self.read(batch_agg_df.select(self.keys), predicate)
                )
            )

        self.apply(batch_id, build_changes)

    def insert_new(
        self, batch_id: object, df: DataFrame, predicate: Column | None = None
    ) -> DataFrame:
        """Insert and return the distinct rows whose keys are not already in the table."""

        def build_changes() -> DataFrame:
            distinct_df = df.select(self._fields.names).distinct()
            return distinct_df.join(
                self.read(distinct_df.select(self.keys), predicate), self.keys, "anti"
            )

        return self.apply(batch_id, build_changes)

    def _path(self, folder: str) -> str:
        return self._workspace.path(f"{self._name}/{folder}")

    def _folders(self, folder: str) -> list[str]:
        names = storage.list_directory(self._workspace.spark, self._path(folder))
        return [name for name in names if not name.startswith(("_", "."))]

    def _indexed_version(self) -> int:
        return max(map(_parse_version, self._folders("merged")), default=0)

    def _index(self, version: int) -> dict[str, dict[str, int]]:
        """Load a compaction's index: the directory and size of each active run per partition, oldest first."""
        path = self._path(f"merged/{version:012}/_runs.json")
        return (
            json.loads(storage.read_small_file(self._workspace.spark, path))
            if version
            else {}
        )

    def _runs(self) -> dict[str, list[str]]:
        """Return each partition's run directories: those in the latest index, followed by newer change sets."""
        indexed_version = self._indexed_version()
        runs = defaultdict(
            list,
            {part: list(sizes) for part, sizes in self._index(indexed_version).items()},
        )
        for folder in (
            f"changes/{name}"
            for name in self._folders("changes")
            if _parse_version(name) > indexed_version
        ):
            for part in self._folders(folder):
                runs[part].append(folder)
        return runs

    def _compact(self, version: int) -> None:
        """Merge runs and commit them atomically with their index. Tombstones are dropped once no older run remains."""
        spark = self._workspace.spark
        target = f"merged/{version:012}"
        index = self._index(self._indexed_version())
        full_merge_paths = []
        partial_merge_paths = []
        for part, folders in self._runs().items():
            sizes = index.setdefault(part, {})
            new_runs = folders[len(sizes) :]
            sizes |= {
                folder: storage.directory_size_bytes(
                    spark, self._path(f"{folder}/{part}")
                )
                for folder in new_runs
            }
            num_kept = count_runs_to_keep(list(sizes.values()))
            (partial_merge_paths if num_kept else full_merge_paths).extend(
                f"{folder}/{part}" for folder in folders[num_kept:]
            )
            index[part] = {folder: sizes[folder] for folder in folders[:num_kept]}

        def write_compacted(staging_path: str) -> None:
            active_df = self._newest(self._scan(full_merge_paths)).filter(
                "not _deleted"
            )
            self._write(
                active_df.union(self._newest(self._scan(partial_merge_paths))),
                staging_path,
            )
            for part in index.keys() & storage.list_directory(spark, staging_path):
                index[part][target] = storage.directory_size_bytes(
                    spark, f"{staging_path}/{part}"
                )
            storage.write_small_file(
                spark, f"{staging_path}/_runs.json", json.dumps(index)
            )

        self._workspace.output(f"{self._name}/{target}", write_compacted)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        spark = self._workspace.spark
        if not paths:
            return create_local_dataframe(spark, [], self._stored_schema)
        return spark.read.schema(self._stored_schema).parquet(
            *map(self._path, paths), recursiveFileLookup=True
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        """Return the latest version of each key. Tombstones are kept because they mask the key in older runs."""
        latest_version = F.max("_version").over(Window.partitionBy(*self.keys))
        return (
            df.withColumn("_newest", latest_version)
            .filter("_version = _newest")
            .drop("_newest")
        )

    def _current(self, df: DataFrame) -> DataFrame:
        return self._newest(df).filter("not _deleted").select(self._fields.names)

    def _stamped(self, df: DataFrame, version: int) -> DataFrame:
        is_deleted = (
            col("_deleted").eqNullSafe(True) if "_deleted" in df.columns else lit(False)
        )
        typed_cols = [col(field.name).cast(field.dataType) for field in self._fields]
        return df.select(
            *typed_cols,
            *alias_columns(_version=lit(version).cast("long"), _deleted=is_deleted),
        )

    def _write(self, versioned_df: DataFrame, folder: str) -> None:
        """Write files sorted by key, so that Parquet statistics enable data skipping on the leading key columns."""
        rebalanced_df = versioned_df.select("*", self._partition).hint(
            "rebalance", "part"
        )
        rebalanced_df.sortWithinPartitions("part", *self.keys).write.partitionBy(
            "part"
        ).parquet(folder)


def _parse_version(folder: str) -> int:
    return int(folder.split("-", 1)[0])
