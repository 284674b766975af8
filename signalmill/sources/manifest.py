"""Per-day file lists and checksums for a growing input table, built incrementally by scanning each file once."""

import hashlib
import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnull, unix_millis, xxhash64

from signalmill.runtime import create_local_dataframe
from signalmill.sources.storage import is_directory
from signalmill.sources.tables import SCHEMAS
from signalmill.sources.workspace import Workspace

# A file is assumed to be unchanged if all of these metadata fields match.
_FILE_IDENTITY_COLUMNS = ("file_path", "file_size", "file_modification_time")


def digest(value: object) -> str:
    """Return a truncated SHA-256 hex digest of a JSON-serializable value."""
    return hashlib.sha256(json.dumps(value, sort_keys=True).encode()).hexdigest()[:24]


def _file() -> Column:
    path, size, modified_at = (
        col(f"_metadata.{name}") for name in _FILE_IDENTITY_COLUMNS
    )
    return concat_ws(" ", size, unix_millis(modified_at), path).alias("file")


def _checksum(columns: Sequence[str]) -> Column:
    """Return the sum of row hashes, which is independent of row order and file layout."""
    return F.sum(xxhash64(*columns, *map(isnull, columns)).cast("decimal(28)"))


def table_digest(df: DataFrame) -> str:
    """Return a content digest for change detection, for tables small enough to scan on every run."""
    return digest(str(df.agg(_checksum(df.columns)).first()[0]))


def _read_parquet(
    spark: SparkSession, path: str, schema: str, file_ids: Iterable[str]
) -> DataFrame:
    paths = sorted({unquote(file_id.split(" ", 2)[2]) for file_id in file_ids})
    if not paths:
        return create_local_dataframe(spark, [], schema)
    reader = (
        spark.read.option("basePath", path) if is_directory(spark, path) else spark.read
    )
    return reader.schema(schema).parquet(*paths)


@dataclass(frozen=True)
class Manifest:
    """Maps each day of a table to the ``files`` containing its rows and a checksum per named column group.

    The driver holds only one metadata entry per file and day, similar to Spark's file index, and never any row data.
    """

    spark: SparkSession
    path: str
    schema: str
    day: Column
    files: dict[int, list[str]]
    checksums: dict[int, Counter[str]]

    @classmethod
    def update(
        cls,
        workspace: Workspace,
        data_dir: str,
        table: str,
        day: Column,
        **column_groups: Sequence[str],
    ) -> "Manifest":
        """Refresh and return a table's manifest, scanning only files that are new or modified for this workspace.

        Each of the ``column_groups`` gets its own checksum, so an output can depend on a day's IDs but not its labels.
        Files may be added, rewritten, merged or removed between runs. Rows with a null ``day`` are ignored.
        """
        spark = workspace.spark
        path = f"{data_dir}/{table}.parquet"
        manifest_dir = f"manifests/{table}"
        entry_schema = ", ".join(
            [
                "file string",
                "day int",
                *(f"{name} decimal(38)" for name in column_groups),
            ]
        )

        def read_entries(name: str) -> list[dict]:
            entries_df = spark.read.schema(entry_schema).parquet(
                workspace.path(name), recursiveFileLookup=True
            )
            return entries_df.toArrow().to_pylist()

        current_files = set(
            spark.read.format("binaryFile")
            .load(path)
            .select(_file())
            .toArrow()["file"]
            .to_pylist()
        )
        entries = read_entries(manifest_dir) if workspace.has(manifest_dir) else []
        if new_files := current_files.difference(entry["file"] for entry in entries):
            aggs = [
                _checksum(columns).alias(name)
                for name, columns in column_groups.items()
            ]
            name = f"{manifest_dir}/{uuid.uuid4().hex}"
            workspace.table(
                name,
                _read_parquet(spark, path, SCHEMAS[table], new_files)
                .groupBy(_file(), day.alias("day"))
                .agg(*aggs),
            )
            entries += read_entries(name)
        files = defaultdict(list)
        checksums = defaultdict(Counter)
        for entry in entries:
            if entry["file"] in current_files and entry["day"] is not None:
                files[entry["day"]].append(entry["file"])
                checksums[entry["day"]].update(
                    {name: int(entry[name]) for name in column_groups}
                )
        return cls(spark, path, SCHEMAS[table], day, dict(files), dict(checksums))

    @property
    def days(self) -> list[int]:
        """The days that have data, in ascending order."""
        return sorted(self.files)

    def rows(self, days: Sequence[int]) -> DataFrame:
        """Return the rows for the given days with a ``day`` column, reading only files that contain those days."""
        file_ids = [file_id for day in days for file_id in self.files.get(day, ())]
        df = _read_parquet(self.spark, self.path, self.schema, file_ids)
        return df.withColumn("day", self.day).filter(col("day").isin(*days))

    def on(self, day: int, column_group: str) -> str:
        """Return a content digest of a column group for a single day."""
        return digest(self.checksums.get(day, {}).get(column_group))

    def through(self, last_day: int, column_group: str) -> str:
        """Return a content digest of a column group for all days up to and including ``last_day``."""
        return digest(
            [
                (day, self.checksums[day][column_group])
                for day in self.days
                if day <= last_day
            ]
        )
