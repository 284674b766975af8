"""Hot key detection and salted joins for skewed data."""

import math
from collections import Counter
from collections.abc import Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when, xxhash64
from pyspark.sql.types import AtomicType

from signalmill.functions.columns import alias_columns
from signalmill.runtime import (
    estimated_bytes,
    fits_broadcast,
    parallelism,
    shuffle_partitions,
    create_local_dataframe,
)
from signalmill.sources.storage import materialize

SLICE_ROWS_SETTING = "spark.signalmill.skew.minSliceRows"
DEFAULT_SLICE_ROWS = 50_000
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 32
# Target row count for a task that sorts its input several times.
TASK_ROWS = 250_000
# Skip the row count when a table's estimated size is at most this many bytes times the minimum slice size.
_ROW_BYTES = 8


class KeyProfile:
    """Sample-based key distribution that identifies keys with too many rows for a single task.

    A *slice* is the per-task row limit: a quarter of an average shuffle partition or of TASK_ROWS, whichever is less,
    and at least ``spark.signalmill.skew.minSliceRows`` rows. The profile samples about 32 rows per slice, so the sample
    stays near or below ``32 * MAX_SLICES`` rows for a table of any size. The sample is drawn lazily and reused for every
    combination of the profiled columns. It affects only partitioning, never results.

    Pass a ``row_id`` column if there is one. Without it, salting has to read and hash all columns.
    """

    def __init__(
        self, rows: DataFrame, columns: Sequence[str], row_id: str | None = None
    ):
        self._rows = rows.select(*dict.fromkeys(columns))
        self.row_id = row_id

    @cached_property
    def _sizes(self) -> tuple[int, int]:
        """The table's row count (0 if it is too small to be worth counting) and the number of rows per slice."""
        spark = self._rows.sparkSession
        min_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
        row_count = (
            self._rows.count()
            if estimated_bytes(self._rows) > min_rows * _ROW_BYTES
            else 0
        )
        num_slices = min(
            4 * max(shuffle_partitions(spark), math.ceil(row_count / TASK_ROWS)),
            MAX_SLICES,
        )
        return row_count, max(min_rows, math.ceil(row_count / num_slices))

    @cached_property
    def _sample(self) -> tuple[pa.Table | None, int]:
        """The sampled rows (None if the table fits in one slice) and the number of samples per slice."""
        row_count, slice_rows = self._sizes
        samples_per_slice = min(SAMPLES_PER_SLICE, slice_rows)
        return (
            self._rows.sample(samples_per_slice / slice_rows, seed=0).toArrow()
            if row_count > slice_rows
            else None
        ), samples_per_slice

    def hot_keys(self, keys: Sequence[str]) -> dict[tuple, int]:
        """Return the estimated number of slices for each key that exceeds one slice."""
        sample, samples_per_slice = self._sample
        if sample is None:
            return {}
        counts = (
            Counter(zip(*[sample[key].to_pylist() for key in keys]))
            if keys
            else {(): sample.num_rows}
        )
        return {
            key: math.ceil(count / samples_per_slice)
            for key, count in counts.items()
            if count > samples_per_slice
        }

    def row_counts(self, keys: Sequence[str]) -> tuple[int, int]:
        """Return approximate row counts for non-hot keys (an upper bound) and for hot keys."""
        row_count, slice_rows = self._sizes
        slice_counts = self.hot_keys(keys).values()
        return max(
            row_count - slice_rows * (sum(slice_counts) - len(slice_counts)), 0
        ), min(slice_rows * sum(slice_counts), row_count)

    def is_hot(self, keys: Sequence[str]) -> Column:
        """Return a predicate that matches the hot keys in any DataFrame with these columns."""
        if not keys:
            return lit(True)
        schema = self._rows.select(*keys).schema.toNullable()
        key_hash = xxhash64(
            *[col(field.name).try_cast(field.dataType) for field in schema]
        )
        hot_hashes = (
            create_local_dataframe(self._rows.sparkSession, self.hot_keys(keys), schema)
            .select(key_hash)
            .collect()
        )
        return key_hash.isin([row[0] for row in hot_hashes])

    def cut_points(self, keys: Sequence[str], order: Sequence[str]) -> list[dict]:
        """Return the range boundaries (key and order values) that split each hot group, at most one per slice."""
        hot_keys = self.hot_keys(keys)
        if not hot_keys:
            return []
        sample, samples_per_slice = self._sample
        sorted_sample = sample.select([*keys, *order]).sort_by(
            [(c, "ascending") for c in order], null_placement="at_start"
        )
        key_counts, boundaries = Counter(), []
        for row in sorted_sample.to_pylist():
            key = tuple(row[column] for column in keys)
            key_counts[key] += 1
            if key in hot_keys and key_counts[key] % samples_per_slice == 0:
                boundaries.append(row)
        return boundaries


def repartition_by_task_size(
    rows: DataFrame, keys: Sequence[str], count: int
) -> DataFrame:
    """Repartition about ``count`` rows by ``keys`` into partitions of TASK_ROWS, ahead of windows or joins on these keys.

    Every window and join in a stage holds its own sorted copy of a task's rows, whereas Spark sizes tasks by the
    session's partition count and by compressed bytes. This replaces their shuffle; small tables are returned unchanged.
    """
    spark = rows.sparkSession
    num_tasks = math.ceil(count / TASK_ROWS)
    if not keys or num_tasks <= parallelism(spark):
        return rows
    return rows.repartition(
        min(num_tasks, max(MAX_SLICES, shuffle_partitions(spark))), *keys
    )


def equi_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join on columns of the same name. With ``null_safe``, null keys match each other."""
    if not null_safe:
        return rows.join(lookup_df, list(on), how)
    key_aliases = {key: f"_other_{key}" for key in on}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    profile: KeyProfile | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join a lookup table to rows whose join keys may be heavily skewed (left, inner, semi or anti).

    Spark broadcasts a lookup table within the broadcast threshold, in which case skew does not matter. Otherwise
    rows with hot keys are salted by a hash of their values, which is stable under task retries, and only the
    lookup rows for those keys are replicated. Pass the ``profile`` of a cheaper table with the same keys to
    avoid computing ``rows`` for the sample.
    """
    return skew_join_all(rows, [lookup_df], on, how, profile, null_safe)


def skew_join_all(
    rows: DataFrame,
    lookup_dfs: Sequence[DataFrame],
    on: Sequence[str],
    how: str = "left",
    profile: KeyProfile | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Apply :func:`skew_join` to several tables with the same keys. They share one salt, so ``rows`` is shuffled once."""
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"cannot salt a {how} join")
    profile = profile or KeyProfile(rows, on)
    hot_keys = {} if all(map(fits_broadcast, lookup_dfs)) else profile.hot_keys(on)
    if hot_keys:
        num_salts = when(profile.is_hot(on), 2 * max(hot_keys.values())).otherwise(1)
        atomic_columns = [
            field.name
            for field in rows.schema
            if isinstance(field.dataType, AtomicType)
        ]
        hash_columns = [profile.row_id] if profile.row_id else atomic_columns
        rows = rows.withColumn(
            "_salt", pmod(xxhash64(*hash_columns), num_salts).cast("int")
        )
        lookup_dfs = [
            lookup_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
            for lookup_df in lookup_dfs
        ]
        on = [*on, "_salt"]
    for lookup_df in lookup_dfs:
        rows = equi_join(rows, lookup_df, on, how, null_safe)
    return rows.drop("_salt")


def materialize_for_skew_join(rows: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Materialize ``rows`` if a :func:`skew_join` with ``lookup_df`` would sample them, to avoid costly recomputation."""
    return rows if fits_broadcast(lookup_df) else materialize(rows)


def filter_groups(
    rows: DataFrame, keys: Sequence[str], condition: Column, **aggregates: Column
) -> DataFrame:
    """Return the rows of the groups whose ``aggregates`` satisfy ``condition``, with those aggregates as columns.

    Groups are partially aggregated before the shuffle and joined back with :func:`skew_join`, so no task needs a whole group.
    """
    groups_df = rows.groupBy(*keys).agg(*alias_columns(**aggregates)).filter(condition)
    # Wrapping the keys in new expressions forces a small separate shuffle of the filtered groups. Only then does adaptive
    # execution know their size, so it can broadcast them or split a partition that is skewed but too small for salting.
    return skew_join(
        rows,
        groups_df.withColumns({key: when(condition, col(key)) for key in keys}),
        keys,
        "inner",
    )
