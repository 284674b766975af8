"""Shared storage helpers built on the Hadoop FileSystem API, and lineage truncation that survives executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from signalmill.runtime import fits_broadcast

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

type Store = Callable[..., DataFrame]


def _resolve_hadoop_path(spark: SparkSession, path: str):
    # Looking up the fully qualified class name takes one JVM call instead of one per package segment.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def directory_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def list_input_batches(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the non-hidden files and subdirectories in an input directory."""
    if not exists(spark, folder):
        raise FileNotFoundError(folder)
    return [
        name
        for name in list_directory(spark, folder)
        if not name.startswith(("_", "."))
    ]


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, such as a model's settings, without starting a Spark job."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a text file written by :func:`write_small_file`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def publish_directory(spark: SparkSession, staged: str, target: str) -> None:
    """Atomically rename a staged directory to its final path. Fails if the target already exists."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, staged)[1], target_path):
        raise OSError(f"could not rename {staged} to {target}")


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; that one gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="signalmill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared root."""
    return f"{get_shared_root(spark)}/signalmill/{purpose}-{uuid.uuid4().hex}"


def _write_scratch(
    rows: DataFrame,
    folder: str,
    schema: StructType | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    spark = rows.sparkSession
    writer = (
        rows.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
        if partition_by
        else rows.write
    )
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        folder
    )
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(schema or rows.schema).parquet(folder)


def materialize(rows: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, optionally with a compatible schema.

    Unlike caching, this survives executor loss and gives downstream steps column pruning and accurate size
    statistics for join planning. The scratch directory is created here and deleted when the application exits.
    """
    return _write_scratch(rows, new_scratch_path(rows.sparkSession, "scratch"), schema)


class _ShuffleCleanup:
    """Enables shuffle file cleanup at the end of each query while any thread is inside the context."""

    def __init__(self):
        self._lock = threading.Lock()
        self._entered: dict[SparkSession, list[str]] = {}

    @contextmanager
    def on(self, spark: SparkSession) -> Iterator[None]:
        with self._lock:
            self._entered.setdefault(spark, []).append(
                spark.conf.get(SHUFFLE_CLEANUP_SETTING)
            )
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        try:
            yield
        finally:
            with self._lock:
                spark.conf.set(SHUFFLE_CLEANUP_SETTING, self._entered[spark].pop())


_shuffle_cleanup = _ShuffleCleanup()


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a :func:`materialize` variant for a long job's intermediate tables, which are deleted on context exit.

    The yielded function takes a DataFrame and optional partition columns. Each step's shuffle files are deleted as
    soon as the step is written, so peak shuffle disk usage is that of the largest step rather than the sum of all
    steps. Results needed after the context exits must be written elsewhere.
    """
    root = new_scratch_path(spark, "steps")

    def materialize_step(
        rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        with _shuffle_cleanup.on(spark):
            return _write_scratch(
                rows, f"{root}/{uuid.uuid4().hex}", None, partition_by
            )

    try:
        yield materialize_step
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, root)
        fs.delete(hadoop_path, True)


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize a join input unless it is known to be broadcastable, so its actual size drives the join strategy.

    Spark overestimates the size of a small aggregate over a large log, which would otherwise cause it to
    shuffle the log.
    """
    return df if fits_broadcast(df) else materialize(df)
