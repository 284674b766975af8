"""Categorical encoding: dictionary encoding for any cardinality, and feature hashing as an alternative."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    get,
    inline,
    lit,
    lower,
    nullif,
    octet_length,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from signalmill.functions.codes import recode
from signalmill.functions.columns import ColumnLike, bind_once, alias_columns
from signalmill.functions.hashing import md5_bucket
from signalmill.functions.numeric import fill_null
from signalmill.operators.ordered import number_rows
from signalmill.operators.reshape import level_counts
from signalmill.operators.skew import KeyProfile, equi_join, skew_join
from signalmill.runtime import broadcast_threshold
from signalmill.sources.state import read_state, write_state
from signalmill.sources.storage import materialize

# Spark ML keeps the entire model in memory and broadcasts it, with at least one weight per feature.
MAX_FEATURES = 2**24
_LEVEL_OVERHEAD_BYTES = 24


@dataclass(frozen=True)
class Dictionary:
    """Maps the levels of several categorical fields to integer codes, starting at 1 for each field.

    ``table`` holds ``(field, level, count, code)`` and stays distributed to support high-cardinality fields such
    as user IDs. ``sizes`` gives each field's cardinality, in field order. A field uses a broadcast join if its
    ``footprints`` entry, in bytes, is within the session's broadcast threshold, and a salted join otherwise.
    """

    table: DataFrame
    sizes: dict[str, int]
    footprints: dict[str, int]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        fields: Sequence[str],
        null_is_level: bool = True,
        min_count: int = 1,
    ) -> "Dictionary":
        """Assign codes to the levels that occur at least ``min_count`` times, ordered by value with null first."""
        counts = level_counts(rows, fields).filter(col("count") >= min_count)
        counts = counts if null_is_level else counts.dropna(subset=["level"])
        return cls.from_counts(counts, fields, ["number", "whole", "level"])

    @classmethod
    def of_tokens(
        cls, tokens_df: DataFrame, fields: Sequence[str], min_count: int = 1
    ) -> "Dictionary":
        """Assign codes, in code point order, to the levels in at least ``min_count`` rows of :func:`token_counts`."""
        return cls.from_counts(
            tokens_df.groupBy("field", "level")
            .count()
            .filter(col("count") >= min_count),
            fields,
        )

    @classmethod
    def by_frequency(cls, rows: DataFrame, fields: Sequence[str]) -> "Dictionary":
        """Assign codes to all non-null levels in descending order of frequency."""
        return cls._measure(
            _assign_codes_by_frequency(level_counts(rows, fields)), fields
        )

    @classmethod
    def most_frequent(
        cls, counts: DataFrame, limits: Mapping[str, int]
    ) -> "Dictionary":
        """Keep the ``limits[field]`` most frequent levels of each field from ``(field, level, count)`` rows."""
        return cls._measure(
            _assign_codes_by_frequency(counts).filter(
                col("code") <= recode("field", limits)
            ),
            list(limits),
        )

    @classmethod
    def from_counts(
        cls, counts: DataFrame, fields: Sequence[str], order: Sequence[str] = ("level",)
    ) -> "Dictionary":
        """Assign codes to ``(field, level, count)`` rows sorted by ``order``, such as a first-seen timestamp."""
        return cls._measure(_assign_codes(counts, order), fields)

    @classmethod
    def _measure(cls, table: DataFrame, fields: Sequence[str]) -> "Dictionary":
        table = materialize(table)
        size_in_bytes = F.sum(
            fill_null(octet_length("level"), 0) + _LEVEL_OVERHEAD_BYTES
        )
        field_stats = {
            row[0]: row[1:]
            for row in table.groupBy("field").agg(count("*"), size_in_bytes).collect()
        }
        sizes, footprints = (
            {field: field_stats.get(field, (0, 0))[i] for field in fields}
            for i in (0, 1)
        )
        return cls(table, sizes, footprints)

    @property
    def width(self) -> int:
        """The total number of levels across all fields."""
        return sum(self.sizes.values())

    @property
    def offsets(self) -> dict[str, int]:
        """Each field's one-hot offset, which is the number of levels in all preceding fields."""
        return dict(zip(self.sizes, accumulate(self.sizes.values(), initial=0)))

    def encode(self, rows: DataFrame, unseen: int | None = None) -> DataFrame:
        """Add ``<field>_code`` for every field. Levels not in the dictionary are encoded as ``unseen``."""
        profile = KeyProfile(rows, list(self.sizes))
        for field in self.sizes:
            level = col("level").try_cast(rows.schema[field].dataType)
            lookup_df = self._of(field).select(
                level.alias(field), col("code").alias(f"{field}_code")
            )
            rows = self._join(rows, lookup_df, field, field, profile)
        return (
            rows
            if unseen is None
            else rows.fillna(unseen, [f"{field}_code" for field in self.sizes])
        )

    def decode(self, rows: DataFrame) -> DataFrame:
        """Add each field's level, as a string, to rows that contain only ``<field>_code``."""
        profile = KeyProfile(rows, [f"{field}_code" for field in self.sizes])
        for field in self.sizes:
            lookup_df = self._of(field).select(
                col("code").alias(f"{field}_code"), col("level").alias(field)
            )
            rows = self._join(rows, lookup_df, field, f"{field}_code", profile)
        return rows

    def indices(self) -> Column:
        """Return the sorted one-hot indices of an encoded row's known levels, 1-based across all fields."""
        global_indices = [
            nullif(f"{field}_code", lit(0)) + offset
            for field, offset in self.offsets.items()
        ]
        return array_compact(array(*global_indices))

    def one_hot(self) -> Column:
        """Return an encoded row's one-hot ``(index, value)`` entries, sorted by 0-based index."""
        return transform(
            self.indices(),
            lambda index: struct(*alias_columns(index=index - 1, value=lit(1.0))),
        )

    def with_slots(self, tokens_df: DataFrame) -> DataFrame:
        """Keep the ``(field, level)`` rows found in the dictionary and add their 1-based one-hot index as ``slot``."""
        slots_df = self.table.select("field", "level", self._slot().alias("slot"))
        return skew_join(tokens_df, slots_df, ["field", "level"], "inner")

    def multi_hot(
        self, tokens_df: DataFrame, key: str, value: ColumnLike, name: str = "entries"
    ) -> DataFrame:
        """Collect ``(index, value)`` entries, sorted by 0-based index, for each ``key`` with a known token."""
        entry = struct(*alias_columns(index=col("slot") - 1, value=value))
        return (
            self.with_slots(tokens_df)
            .groupBy(key)
            .agg(sort_array(collect_list(entry)).alias(name))
        )

    def save(self, path: str) -> None:
        """Write the table, including each level's one-hot ``index``, and the size metadata."""
        self.table.withColumn("index", self._slot()).write.parquet(f"{path}/levels")
        write_state(path, {"sizes": self.sizes, "footprints": self.footprints})

    @classmethod
    def load(cls, path: str) -> "Dictionary":
        """Load a dictionary written by :meth:`save`."""
        reader = SparkSession.active().read.schema(
            "field string, level string, count bigint, code bigint"
        )
        return cls(reader.parquet(f"{path}/levels"), **read_state(path))

    def _slot(self) -> Column:
        return col("code") + recode("field", self.offsets, 0)

    def _of(self, field: str) -> DataFrame:
        return self.table.filter(col("field") == field)

    def _join(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        field: str,
        on: str,
        profile: KeyProfile,
    ) -> DataFrame:
        if self.footprints[field] <= broadcast_threshold(rows.sparkSession):
            return equi_join(rows, broadcast(lookup_df), [on], null_safe=True)
        return skew_join(rows, lookup_df, [on], profile=profile, null_safe=True)


def _assign_codes(counts: DataFrame, order: Sequence[str]) -> DataFrame:
    numbered_df = number_rows(materialize(counts), ["field"], order, "code")
    return numbered_df.select(
        "field", "level", "count", (col("code") + 1).alias("code")
    )


def _assign_codes_by_frequency(counts: DataFrame) -> DataFrame:
    return _assign_codes(
        counts.dropna(subset=["level"]).withColumn("_rarity", -col("count")),
        ["_rarity", "level"],
    )


def ordinal_rank(value: ColumnLike, scale: Sequence[str]) -> Column:
    """Return the 1-based rank of a level on an ordinal scale, ignoring case, or null if it is not on the scale."""
    return recode(
        lower(value), {level.lower(): rank for rank, level in enumerate(scale, start=1)}
    )


def hashed_buckets(fields: Sequence[str], buckets: int) -> Column:
    """Return one hash bucket per field, hashing its value (empty string for null) concatenated with its position."""
    hash_inputs = [
        concat_ws("", col(field).cast("string"), lit(str(i)))
        for i, field in enumerate(fields)
    ]
    return array(*[md5_bucket(hash_input, buckets) for hash_input in hash_inputs])


def token_counts(
    rows: DataFrame, keep: Sequence[str], fields: Mapping[str, ColumnLike]
) -> DataFrame:
    """Return ``(*keep, field, level, occurrences, distinct)`` per distinct non-null token in each row's array fields.

    ``distinct`` is the number of such tokens in the row's field. Tokens are counted per row, without a shuffle.
    """
    count_structs = [
        struct(
            *alias_columns(
                field=lit(name),
                tallied=count_indices(array_compact(tokens).cast("array<string>")),
            )
        )
        for name, tokens in fields.items()
    ]
    per_field_df = rows.select(*keep, inline(array(*count_structs))).withColumn(
        "distinct", size("tallied")
    )
    return per_field_df.select(
        *keep, "field", inline("tallied").alias("level", "occurrences"), "distinct"
    )


def as_token_fields(columns: Sequence[str]) -> dict[str, Column]:
    """Wrap each scalar column in a single-element array so it can be used as a token field."""
    return {name: array(name) for name in columns}


def count_indices(indices: ColumnLike) -> Column:
    """Return an array's distinct elements and their counts as ``(index, value)`` structs, in ascending order.

    The array is sorted and run-length encoded, so this needs no shuffle and scales to documents of any length.
    """

    def find_run_ends(sorted_array: Column) -> Column:
        return array_compact(
            transform(
                sorted_array,
                lambda x, i: when(~x.eqNullSafe(get(sorted_array, i + 1)), i),
            )
        )

    def encode_runs(sorted_array: Column, run_ends: Column) -> Column:
        def build_entry(end: Column, run_index: Column) -> Column:
            return struct(
                *alias_columns(
                    index=get(sorted_array, end),
                    value=end - fill_null(get(run_ends, run_index - 1), -1),
                )
            )

        return transform(run_ends, build_entry)

    return bind_once(
        sort_array(indices),
        lambda sorted_array: bind_once(
            find_run_ends(sorted_array),
            lambda run_ends: encode_runs(sorted_array, run_ends),
        ),
    )


def with_sparse_vectors(
    rows: DataFrame,
    entries: str,
    width: int,
    name: str = "features",
    max_width: int = MAX_FEATURES,
) -> DataFrame:
    """Materialise rows, replacing their sorted, 0-based ``(index, value)`` entries with a sparse ML vector.

    Spark cannot cast a struct to a vector, but it can read one back from Parquet as a vector. This keeps the
    conversion in the JVM, avoiding a Python call per row, and produces the stored table that training iterates over.
    """
    if width > max_width:
        raise ValueError(
            f"{width} features exceed the limit of {max_width}; leave out rare ones by a minimum count"
        )
    vector_fields = alias_columns(
        type=lit(0).cast("tinyint"),
        size=lit(max(width, 1)),
        indices=col(entries)["index"].cast("array<int>"),
        values=col(entries)["value"].cast("array<double>"),
    )
    struct_df = rows.withColumn(name, struct(*vector_fields)).drop(entries)
    return materialize(
        struct_df,
        StructType(
            [
                StructField(name, VectorUDT()) if f.name == name else f
                for f in struct_df.schema
            ]
        ),
    )
