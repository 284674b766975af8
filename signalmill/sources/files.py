"""Readers and writers for CSV, JSON Lines, multi-line key-value records and text corpora.

Readers take an explicit schema to avoid a schema inference pass. Writers fail if the path already exists. Sorted
output is range-partitioned, so reading the part files in name order yields the rows in sort order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    get,
    lit,
    regexp_replace,
    split,
    substring_index,
)
from pyspark.sql.types import StructType

from signalmill.functions.entries import parse_colon_entries, get_last_value


def _with_source_path(rows: DataFrame, path_column: str | None) -> DataFrame:
    return (
        rows.withColumn(path_column, col("_metadata.file_path"))
        if path_column
        else rows
    )


def _sort_if_requested(rows: DataFrame, order_by: Sequence) -> DataFrame:
    return rows.orderBy(*order_by) if order_by else rows


def read_csv(
    spark: SparkSession,
    pattern: str,
    schema: str | StructType,
    path_column: str | None = None,
    **options: object,
) -> DataFrame:
    """Read delimited files, by default comma-separated with a header.

    ``path_column`` adds a column with each row's source file path, which may encode a category. Other keyword
    arguments are passed to Spark as CSV options, such as ``sep="::"``, ``encoding="GBK"`` or ``dateFormat``.
    """
    return _with_source_path(
        spark.read.schema(schema).options(**{"header": True, **options}).csv(pattern),
        path_column,
    )


def read_json(
    spark: SparkSession, pattern: str, schema: str, path_column: str | None = None
) -> DataFrame:
    """Recursively read plain or compressed JSON Lines files under the matching paths."""
    return _with_source_path(
        spark.read.schema(schema).json(pattern, recursiveFileLookup=True), path_column
    )


def read_records(spark: SparkSession, pattern: str, schema: str) -> DataFrame:
    """Read records of ``name: value`` lines, separated by blank lines, as one row per record.

    Fields that are missing or cannot be cast to their declared type are null.
    """
    records_df = spark.read.text(
        pattern, lineSep="\n\n", recursiveFileLookup=True
    ).filter(col("value").contains(":"))
    return records_df.select(parse_colon_entries("value").alias("entries")).select(
        *[
            get_last_value("entries", f.name).try_cast(f.dataType).alias(f.name)
            for f in StructType.fromDDL(schema)
        ]
    )


def read_documents(spark: SparkSession, root: str, per_file: bool = False) -> DataFrame:
    """Recursively read a directory of text files as ``(document, text)`` rows.

    By default each line is a document whose ID is the text before the first tab, which suits large corpora.
    With ``per_file``, each file is a document whose ID is the file name without its extension.
    """
    text_df = spark.read.text(root, wholetext=per_file, recursiveFileLookup=True)
    if per_file:
        file_stem = substring_index("_metadata.file_name", ".", 1)
        return text_df.select(file_stem.alias("document"), col("value").alias("text"))
    fields = split("value", "\t", 2)
    return text_df.select(
        get(fields, 0).alias("document"), get(fields, 1).alias("text")
    )


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), rebalance: bool = True
) -> None:
    """Write Parquet. Rebalancing writes a small partition as one file and splits a large one across tasks.

    Rebalancing requires a shuffle, so it can be disabled for data already clustered by partition, such as daily logs.
    """
    if partition_by and rebalance:
        rows = rows.hint("rebalance", *partition_by)
    rows.write.parquet(path, partitionBy=list(partition_by) or None)


def write_csv(
    rows: DataFrame, path: str, order_by: Sequence = (), compression: str = "none"
) -> None:
    """Write CSV files with a header, preserving leading and trailing whitespace."""
    _sort_if_requested(rows, order_by).write.csv(
        path,
        header=True,
        compression=compression,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_json(rows: DataFrame, path: str, compression: str = "none") -> None:
    """Write JSON Lines with microsecond-precision timestamps."""
    writer = rows.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    writer.json(path, compression=compression, ignoreNullFields=False)


def write_lines(
    rows: DataFrame, column: str, path: str, order_by: Sequence = ()
) -> None:
    """Write a single string column as text, one line per row."""
    _sort_if_requested(rows, order_by).select(column).write.text(path)


def write_records(rows: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write rows in the format read by :func:`read_records`, replacing line breaks in values with spaces."""
    field_lines = [
        concat(
            lit(f"{name}: "),
            regexp_replace(col(name).cast("string"), "[\r\n]", " "),
            lit("\n"),
        )
        for name in rows.columns
    ]
    rows.select(concat_ws("", *field_lines)).write.text(path, compression=compression)
