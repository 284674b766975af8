"""A merge-on-read Parquet table of the latest row per key, for streams that can upsert without reading the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from signalmill.runtime import create_local_dataframe
from signalmill.sources import storage
from signalmill.sources.workspace import Workspace


class ChangeLog:
    """A log of upserts stored in segments, directories that each cover a range of consecutive batch IDs starting at 0.

    As soon as ``fan_in`` segments of equal length are complete, they are compacted into one. Both write amplification
    and the number of directories read are therefore logarithmic in the number of batches. Segments superseded by
    compaction are no longer read, but remain until the caller deletes them.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        fan_in: int = 8,
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self._workspace = workspace
        self._name = name
        self._keys = list(keys)
        self._fan_in = fan_in
        self._schema = StructType(list(schema.toNullable())).add("_batch", "long")

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been written."""
        return self._workspace.has(self._folder(batch_id, batch_id))

    def append(self, batch_id: int, changes_df: DataFrame) -> None:
        """Write a batch with at most one row per key and compact the segments it completes. Idempotent per batch ID."""
        self._workspace.table(
            self._folder(batch_id, batch_id),
            changes_df.withColumn("_batch", lit(batch_id).cast("long")),
        )
        segment_length = 1
        while (batch_id + 1) % (segment_length * self._fan_in) == 0:
            segment_length *= self._fan_in
        if segment_length > 1:
            start_batch = batch_id + 1 - segment_length
            self._workspace.table(
                self._folder(start_batch, batch_id), lambda: self._newest(start_batch)
            )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(0).drop("_batch")

    def _folder(self, start_batch: int, end_batch: int) -> str:
        return f"{self._name}/{start_batch:012}-{end_batch:012}"

    def _newest(self, start_batch: int) -> DataFrame:
        """Return the latest row per key from ``start_batch`` onwards, reading the longest covering segments."""
        spark = self._workspace.spark
        dir_names = storage.list_directory(spark, self._workspace.path(self._name))
        end_by_start = dict(
            map(int, name.split("-")) for name in dir_names if name[0].isdigit()
        )
        paths = []
        while start_batch in end_by_start:
            paths.append(
                self._workspace.path(
                    self._folder(start_batch, end_by_start[start_batch])
                )
            )
            start_batch = end_by_start[start_batch] + 1
        if any(start > start_batch for start in end_by_start):
            raise FileNotFoundError(
                f"batch {start_batch} of {self._workspace.path(self._name)} is missing"
            )
        df = (
            spark.read.schema(self._schema).parquet(*paths)
            if paths
            else create_local_dataframe(spark, [], self._schema)
        )
        latest_row = max_by(struct(*df.drop(*self._keys).columns), "_batch").alias(
            "_last"
        )
        return (
            df.groupBy(self._keys)
            .agg(latest_row)
            .select(*self._keys, "_last.*")
            .select(self._schema.names)
        )
