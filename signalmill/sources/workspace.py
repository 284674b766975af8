"""A job's output directory: a resumable store for tables, partitions, models and exports."""

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from signalmill.runtime import map_concurrently
from signalmill.sources import files, storage

log = logging.getLogger(__name__)

type Rows = DataFrame | Callable[[], DataFrame]


def resolve(source: Rows) -> DataFrame:
    """Return ``source`` if it is a DataFrame; otherwise call it to build one."""
    return source if isinstance(source, DataFrame) else source()


class Workspace:
    """Named outputs under one directory, each written exactly once.

    Each output is written under ``_staging`` and committed with an atomic rename. Existing outputs are skipped,
    so any job can be resumed by rerunning it with the same directory. Outputs are never overwritten or deleted,
    so changed inputs or settings require a new directory; :meth:`open` raises an error if the settings have
    changed.

    A DataFrame may be passed as a callable, which is evaluated only if the output is missing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        job: str,
        root: str | None = None,
        /,
        **settings: object,
    ) -> "Workspace":
        """Open the workspace at ``root``, or create one for this job in the cluster's shared directory.

        ``settings`` are the parameters that affect the job's outputs. They are saved in the workspace, and rerunning
        with different values raises an error to prevent reuse of stale outputs.
        """
        workspace = cls(spark, root or storage.new_scratch_path(spark, job))
        if settings:
            workspace._require_settings(job, json.dumps(settings, default=str))
        log.info("%s writes to %s", job, workspace.root)
        return workspace

    def path(self, name: str) -> str:
        """Return the full path of an output."""
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        """Return whether an output has been committed."""
        return storage.exists(self.spark, self.path(name))

    def staging(self) -> str:
        """Return a unique staging path for writing an output before it is committed."""
        return self.path(f"_staging/{uuid.uuid4().hex}")

    def output(self, name: str, write_fn: Callable[[str], object]) -> str:
        """Stage an output with ``write_fn`` and commit it, unless it already exists. Return the output path."""
        if self.has(name):
            log.info("keeping finished output %s", self.path(name))
        else:
            staging_path = self.staging()
            write_fn(staging_path)
            storage.publish_directory(self.spark, staging_path, self.path(name))
        return self.path(name)

    def table(
        self,
        name: str,
        source: Rows,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
    ) -> DataFrame:
        """Write a Parquet table with :func:`signalmill.sources.files.write_parquet` and read it back."""
        if self.has(name) and not partition_by:
            return self.read(name)
        source = resolve(source)
        path = self.output(
            name,
            lambda folder: files.write_parquet(source, folder, partition_by, rebalance),
        )
        return self.spark.read.schema(source.schema).parquet(path)

    def read(self, name: str) -> DataFrame:
        """Read a committed Parquet table."""
        return self.spark.read.parquet(self.path(name))

    def partitions(
        self,
        name: str,
        partition_by: Sequence[str],
        values: Iterable,
        build_fn: Callable[[list], DataFrame],
        rebalance: bool = True,
    ) -> DataFrame:
        """Return the requested partitions of an incremental table, computing only the missing ones.

        ``values`` are integer or date values of the first column in ``partition_by``. ``build_fn`` receives all
        missing values and returns their rows, so they are computed in a single pass over the input.
        """
        partition_dirs = {value: f"{partition_by[0]}={value}" for value in values}
        existing_dirs = set(storage.list_directory(self.spark, self.path(name)))
        missing_values = [
            value
            for value, folder in partition_dirs.items()
            if folder not in existing_dirs
        ]
        reader = self.spark.read.option("basePath", self.path(name))
        if missing_values or not partition_dirs:
            df = build_fn(missing_values)
            df = df.filter(df[partition_by[0]].isin(missing_values))
            staging_path = self.staging()
            files.write_parquet(df, staging_path, partition_by, rebalance)
            for folder in set(
                storage.list_directory(self.spark, staging_path)
            ).intersection(partition_dirs.values()):
                storage.publish_directory(
                    self.spark,
                    f"{staging_path}/{folder}",
                    self.path(f"{name}/{folder}"),
                )
                existing_dirs.add(folder)
            if existing_dirs.isdisjoint(partition_dirs.values()):
                return df.limit(0)
            reader = reader.schema(df.schema)
        return reader.parquet(
            *[
                self.path(f"{name}/{folder}")
                for folder in partition_dirs.values()
                if folder in existing_dirs
            ]
        )

    def model[Model](
        self,
        name: str,
        model_cls: type[Model],
        fit_fn: Callable[[], Model],
        reload: bool = False,
    ) -> Model:
        """Load a saved model, or fit and save it. ``model_cls`` must implement ``load(path)`` and ``save(path)``.

        With ``reload``, a newly fitted model is also loaded back, so that the job uses exactly what was saved.
        """
        if self.has(name):
            return model_cls.load(self.path(name))
        model = fit_fn()
        path = self.output(name, model.save)
        return model_cls.load(path) if reload else model

    def tables(self, sources: Mapping[str, Rows]) -> list[DataFrame]:
        """Write several tables concurrently and return them in input order."""
        return map_concurrently(
            self.spark, lambda name: self.table(name, sources[name]), sources
        )

    def csv(
        self,
        name: str,
        source: Rows,
        order_by: Sequence = (),
        compression: str = "none",
    ) -> str:
        """Export CSV files with a header."""
        return self.output(
            name,
            lambda folder: files.write_csv(
                resolve(source), folder, order_by, compression
            ),
        )

    def json(self, name: str, source: Rows) -> str:
        """Export JSON Lines files."""
        return self.output(
            name, lambda folder: files.write_json(resolve(source), folder)
        )

    def text(
        self, name: str, source: Rows, column: str, order_by: Sequence = ()
    ) -> str:
        """Export one column as text lines."""
        return self.output(
            name,
            lambda folder: files.write_lines(resolve(source), column, folder, order_by),
        )

    def texts(
        self, sources: Mapping[str, Rows], column: str, order_by: Sequence = ()
    ) -> list[str]:
        """Export several text outputs concurrently, such as train and test splits."""
        return map_concurrently(
            self.spark,
            lambda name: self.text(name, sources[name], column, order_by),
            sources,
        )

    def report(self, name: str, source: Rows) -> str:
        """Export a summary table as JSON Lines under ``reports``, rebalanced to avoid small files."""
        return self.json(f"reports/{name}", lambda: resolve(source).hint("rebalance"))

    def figures(self, name: str, **metrics: float | None) -> str:
        """Export named metrics as a single-record report."""
        log.info("%s: %s", name, metrics)
        return self._records(name, [metrics])

    def progress(self, name: str, losses: Sequence[float]) -> str:
        """Export the training loss after each pass over the data."""
        return self._records(
            name,
            [
                {"pass": epoch, "loss": loss}
                for epoch, loss in enumerate(losses, start=1)
            ],
        )

    def _records(self, name: str, records: Sequence[Mapping]) -> str:
        lines = "".join(json.dumps(record) + "\n" for record in records)
        return self.output(
            f"reports/{name}",
            lambda folder: storage.write_small_file(
                self.spark, f"{folder}/figures.json", lines
            ),
        )

    def _require_settings(self, job: str, settings: str) -> None:
        def write_settings(folder: str) -> None:
            storage.write_small_file(self.spark, f"{folder}/settings.json", settings)

        saved_settings = storage.read_small_file(
            self.spark,
            f"{self.output(f'_settings/{job}', write_settings)}/settings.json",
        )
        if json.loads(saved_settings) != json.loads(settings):
            raise ValueError(
                f"{self.root} holds {job} with {saved_settings}; use a new folder for {settings}"
            )
