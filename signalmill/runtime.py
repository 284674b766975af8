"""Spark execution helpers: parallelism, concurrent actions and bounded collects."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_ACTIONS = 8
SPLIT_BYTES = 128 * 2**20


def parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism, the number of tasks it runs concurrently."""
    return spark.sparkContext.defaultParallelism


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before adaptive query execution coalesces them."""
    return spark._jconf.numShufflePartitions()


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, based on file sizes and without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan with too few files across all cores, ahead of expensive per-row work.

    A scan with enough files or splits is returned unchanged, so this never shuffles large inputs.
    """
    num_cores = parallelism(df.sparkSession)
    if (
        estimated_bytes(df) > num_cores * SPLIT_BYTES
        or len(df.inputFiles()) >= num_cores
    ):
        return df
    return df.repartition(num_cores, *keys)


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the estimated size of ``table`` is within the session's broadcast threshold."""
    return estimated_bytes(table) <= broadcast_threshold(table.sparkSession)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows. Uses Arrow so that evaluating it starts no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising ``ValueError`` instead of truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}, found more")
    return rows


def map_concurrently[Item, Result](
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Apply a Spark action to each item in a thread pool, so that independent jobs can use otherwise idle cores."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run the given callables concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
