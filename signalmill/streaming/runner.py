"""Helpers for streaming Parquet files into persisted tables."""

import threading
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from signalmill.runtime import parallelism
from signalmill.sources.change_log import ChangeLog
from signalmill.sources.tables import SCHEMAS
from signalmill.sources.workspace import Workspace

FILES_PER_BATCH = 1000

# Keep state in RocksDB on the executors' disks, and checkpoint only each micro-batch's changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_stream_start_lock = threading.Lock()


def read_file_stream(
    spark: SparkSession, input_dir: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Stream a table's Parquet files from ``input_dir`` and its subdirectories, in order of arrival."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default Spark skips files timestamped over a week before the newest one, even if they were just moved here.
    return reader.option("maxFileAge", "36500d").parquet(
        input_dir, recursiveFileLookup=True
    )


def start_stream(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
    spark_conf: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start or resume a query that passes each micro-batch of new or updated rows to ``process_batch``.

    The query stops after processing the available files, or keeps polling if ``trigger_interval`` is set, for example
    to ``"1 minute"``. After a failure the last batch is replayed with the same batch ID, so ``process_batch`` must be
    idempotent. ``spark_conf`` provides defaults for this query; values already set on the session take precedence.
    """
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    session_conf = stream_df.sparkSession.conf
    # A query copies the session config when it starts, so these values can be unset right afterwards.
    with _stream_start_lock:
        temp_conf = {
            key: value
            for key, value in (spark_conf or {}).items()
            if session_conf.get(key, None) is None
        }
        try:
            for key, value in temp_conf.items():
                session_conf.set(key, value)
            return writer.start()
        finally:
            for key in temp_conf:
                session_conf.unset(key)


def await_streams(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def run_file_stream(
    workspace: Workspace,
    input_dir: str,
    table_name: str,
    process_batch: Callable[[DataFrame, int], None],
    files_per_batch: int,
    trigger_interval: str | None,
) -> None:
    """Run :func:`start_stream` on a table's raw files until it terminates, using the workspace's checkpoint."""
    stream_df = read_file_stream(
        workspace.spark, input_dir, table_name, files_per_batch
    )
    await_streams(
        start_stream(
            stream_df, workspace.path("checkpoint"), process_batch, trigger_interval
        )
    )


def maintain_aggregate_table(
    workspace: Workspace,
    table_name: str,
    aggregate_df: DataFrame,
    key_columns: Sequence[str],
    trigger_interval: str | None = None,
    companion_queries: Sequence[StreamingQuery] = (),
) -> DataFrame:
    """Incrementally write a streaming aggregate to the :class:`ChangeLog` ``table_name`` and return that table.

    Spark's state store holds the running aggregates per key, and the IDs that ``dropDuplicates`` has seen. Each
    micro-batch looks up and appends only the keys it contains, so its cost does not grow with the table.
    There is no watermark: state is never evicted, and late data is always included.

    Starting the query or losing an executor reloads state from the checkpoint, so keep large streams running with
    ``trigger_interval``. The number of state partitions is fixed on the first run by ``spark.sql.shuffle.partitions``,
    defaulting to one per core. ``companion_queries`` are awaited with this query; if any fails, all are stopped.
    """
    change_log = ChangeLog(workspace, table_name, aggregate_df.schema, key_columns)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if change_log.has(batch_id):
            # The rows are already written, but Spark commits the state of a replayed batch only if it is evaluated.
            batch_df.write.format("noop").mode("append").save()
        change_log.append(batch_id, batch_df)

    checkpoint_dir = workspace.path(f"checkpoints/{table_name}")
    spark_conf = {
        **STATE_SETTINGS,
        "spark.sql.shuffle.partitions": str(parallelism(workspace.spark)),
    }
    await_streams(
        start_stream(
            aggregate_df, checkpoint_dir, write_batch, trigger_interval, spark_conf
        ),
        *companion_queries,
    )
    return change_log.read()
