"""Skew-tolerant window functions.

A standard Spark window sorts each group in a single task, which adaptive query execution cannot split. This module
range-partitions hot groups into slices by their sort order. The window is evaluated within each slice, and one
summary row per slice then propagates aggregates and lag/lead values across slice boundaries. Non-skewed groups are
processed separately with a standard window. Results are exact in both cases.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    desc,
    from_json,
    get,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from signalmill.functions.columns import ColumnLike, as_column, bind_once, literal_array
from signalmill.functions.numeric import fill_null
from signalmill.operators.skew import KeyProfile, equi_join, repartition_by_task_size
from signalmill.sources.storage import materialize, materialize_for_join

_SLICE_COLUMN = "_slice"


class _Frame(Enum):
    GROUP = auto()
    THROUGH = auto()
    BEFORE = auto()
    EARLIER = auto()
    PREVIOUS = auto()
    NEXT = auto()
    ONWARD = auto()


@dataclass(frozen=True)
class _Reducer:
    """An associative aggregate: ``over`` aggregates values and ``merge`` combines a slice's result with its carry-in."""

    over: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


_SUM = _Reducer(F.sum, lambda partial, carry: partial + fill_null(carry, 0))
_MIN = _Reducer(F.min, least)
_MAX = _Reducer(F.max, greatest)
_LAST_NON_NULL = _Reducer(lambda value: last(value, ignorenulls=True), coalesce)


@dataclass(frozen=True)
class Measure:
    """A window aggregate for :meth:`OrderedGroups.scan`, created with this module's factory functions."""

    value: Column
    reducer: _Reducer
    frame: _Frame
    subgroup: tuple[str, ...] = ()

    def within(self, *columns: str) -> "Measure":
        """Return a copy of this measure partitioned by ``columns`` in addition to the group keys."""
        return replace(self, subgroup=columns)


def group_sum(value: ColumnLike) -> Measure:
    """Sum ``value`` over the entire group."""
    return Measure(as_column(value), _SUM, _Frame.GROUP)


def group_size() -> Measure:
    """Count the rows in the group."""
    return group_sum(lit(1))


def group_min(value: ColumnLike) -> Measure:
    """Compute the minimum of ``value`` over the entire group."""
    return Measure(as_column(value), _MIN, _Frame.GROUP)


def group_max(value: ColumnLike) -> Measure:
    """Compute the maximum of ``value`` over the entire group."""
    return Measure(as_column(value), _MAX, _Frame.GROUP)


def running_sum(value: ColumnLike) -> Measure:
    """Compute the cumulative sum, including the current row."""
    return Measure(as_column(value), _SUM, _Frame.THROUGH)


def sum_before(value: ColumnLike) -> Measure:
    """Compute the cumulative sum, excluding the current row."""
    return Measure(as_column(value), _SUM, _Frame.BEFORE)


def max_before(value: ColumnLike) -> Measure:
    """Compute the cumulative maximum, excluding the current row."""
    return Measure(as_column(value), _MAX, _Frame.BEFORE)


def row_index() -> Measure:
    """Compute the zero-based row number within the group."""
    return sum_before(lit(1))


def sum_strictly_earlier(value: ColumnLike) -> Measure:
    """Sum over rows whose first sort column, which must be an integer, is strictly smaller. Ties are excluded."""
    return Measure(as_column(value), _SUM, _Frame.EARLIER)


def fill_forward(value: ColumnLike) -> Measure:
    """Forward-fill with the last non-null value at or before the current row."""
    return Measure(as_column(value), _LAST_NON_NULL, _Frame.THROUGH)


def fill_backward(value: ColumnLike) -> Measure:
    """Backfill with the first non-null value at or after the current row."""
    return Measure(as_column(value), _LAST_NON_NULL, _Frame.ONWARD)


def lag_value(value: ColumnLike) -> Measure:
    """Get the previous row's value, or null for the first row. Nullable values must be wrapped in a struct."""
    return Measure(as_column(value), _LAST_NON_NULL, _Frame.PREVIOUS)


def lead_value(value: ColumnLike) -> Measure:
    """Get the next row's value, or null for the last row. Nullable values must be wrapped in a struct."""
    return Measure(as_column(value), _LAST_NON_NULL, _Frame.NEXT)


def _window_expression(
    measure: Measure, partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Convert a measure to a standard Spark window expression."""
    base_window = Window.partitionBy(*partition_by)
    start = Window.unboundedPreceding
    ordered_window = base_window.orderBy(*order_by)
    match measure.frame:
        case _Frame.PREVIOUS:
            return lag(measure.value).over(ordered_window)
        case _Frame.NEXT:
            return lead(measure.value).over(ordered_window)
        case _Frame.GROUP:
            window = ordered_window.rowsBetween(start, Window.unboundedFollowing)
        case _Frame.THROUGH:
            window = ordered_window.rowsBetween(start, 0)
        case _Frame.BEFORE:
            window = ordered_window.rowsBetween(start, -1)
        case _Frame.EARLIER:
            window = base_window.orderBy(order_by[0]).rangeBetween(start, -1)
        case _Frame.ONWARD:
            # Spark recomputes unbounded-following frames for every row, so use a preceding frame in descending order.
            window = base_window.orderBy(*map(desc, order_by)).rowsBetween(start, 0)
    result = measure.reducer.over(measure.value).over(window)
    return fill_null(result, 0) if measure.reducer is _SUM else result


def _slice_summary(measure: Measure, order_by: Sequence[str]) -> Column:
    """Build the partial aggregate that one slice contributes to the other slices of its group."""
    if measure.reducer is not _LAST_NON_NULL:
        return measure.reducer.over(measure.value)
    agg_func = min_by if measure.frame in (_Frame.NEXT, _Frame.ONWARD) else max_by
    return agg_func(measure.value, when(measure.value.isNotNull(), struct(*order_by)))


def _carry_in(
    measure: Measure, summary_col: str, partition_by: Sequence[str]
) -> Column:
    """Compute a slice's carry-in from the other slices of its group, using a window over the slice summaries."""
    measure = replace(measure, value=col(summary_col))
    match measure.frame:
        case _Frame.GROUP:
            group_agg = _window_expression(measure, partition_by, [_SLICE_COLUMN])
            return (
                group_agg - fill_null(summary_col, 0)
                if measure.reducer is _SUM
                else group_agg
            )
        case _Frame.EARLIER:
            return _window_expression(measure, partition_by, ["_slice_start"])
        case _Frame.NEXT | _Frame.ONWARD:
            return _window_expression(
                replace(measure, frame=_Frame.BEFORE), partition_by, ["_slice_reversed"]
            )
        case _:
            return _window_expression(
                replace(measure, frame=_Frame.BEFORE), partition_by, [_SLICE_COLUMN]
            )


def _slice_number(
    key_schema: StructType, tie_columns: Sequence[str], cuts: list[dict]
) -> Column:
    """Assign each row a slice ID by binary-searching the cut points for its ``key_schema`` columns.

    Rows that match a cut point on ``tie_columns`` (the group keys and first sort column) get dedicated slices.
    Each slice therefore holds either complete sets of tied rows or part of a single set, as required by
    :func:`sum_strictly_earlier`. The search uses ``F.aggregate`` because the optimiser would expand chained
    column expressions to exponential size.
    """
    steps = literal_array(
        [2**bit for bit in reversed(range(len(cuts).bit_length()))], "int"
    )

    def get_tie_key(row: Column) -> Column:
        return struct(*[row[column].alias(column) for column in tie_columns])

    def search(bounds: Column, key: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return when(get(bounds, index + step - 1) < key, index + step).otherwise(
                index
            )

        def to_slice_id(index: Column) -> Column:
            ties_lower = (index > 0) & (
                get_tie_key(key) == get_tie_key(get(bounds, index - 1))
            )
            ties_upper = (index < len(cuts)) & (
                get_tie_key(key) == get_tie_key(get(bounds, index))
            )
            return 3 * index + when(ties_lower, 0).when(ties_upper, 2).otherwise(1)

        return aggregate(steps, lit(0), advance, to_slice_id)

    sorted_cuts = sort_array(
        from_json(lit(json.dumps(cuts, default=str)), ArrayType(key_schema))
    )
    return bind_once(
        sorted_cuts,
        lambda bounds: bind_once(
            struct(*key_schema.names), lambda key: search(bounds, key)
        ),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows with an ascending sort order, reusable across multiple window scans.

    Non-skewed groups are read and shuffled once for all scans. Hot groups are materialised before each scan so
    that computing carry-ins does not recompute the input or an earlier scan.
    """

    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    _ordinary: DataFrame | None
    _sliced: DataFrame | None
    _sliced_count: int = 0
    _scanned: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        profile: KeyProfile | None = None,
    ) -> "OrderedGroups":
        """Group by ``keys`` (empty for a global ordering). ``order_by`` must uniquely identify rows within a group.

        The input is read for key profiling and, if any group is hot, twice for the result, so materialise
        expensive inputs first.
        """
        profile = profile or KeyProfile(df, [*keys, *order_by])
        cuts = profile.cut_points(keys, order_by)
        unskewed_count, hot_count = profile.row_counts(keys)
        if not cuts:
            return cls(
                tuple(keys),
                tuple(order_by),
                repartition_by_task_size(df, keys, unskewed_count),
                None,
            )
        is_hot = profile.is_hot(keys)
        slice_id = _slice_number(
            df.select(*keys, *order_by).schema, [*keys, order_by[0]], cuts
        )
        sliced_df = df.filter(is_hot).withColumn(_SLICE_COLUMN, slice_id)
        unskewed_df = (
            repartition_by_task_size(df.filter(~is_hot), keys, unskewed_count)
            if keys
            else None
        )
        return cls(tuple(keys), tuple(order_by), unskewed_df, sliced_df, hot_count)

    @property
    def rows(self) -> DataFrame:
        """The input DataFrame with all measure columns added so far."""
        dfs = [
            df.drop(_SLICE_COLUMN)
            for df in (self._ordinary, self._sliced)
            if df is not None
        ]
        return reduce(DataFrame.unionByName, dfs)

    def derive(self, **columns: Column) -> "OrderedGroups":
        """Add or replace columns between scans. Group keys and sort columns must not be modified."""
        return self._changed(lambda df: df.withColumns(columns))

    def drop(self, *columns: str) -> "OrderedGroups":
        """Drop intermediate columns."""
        return self._changed(lambda df: df.drop(*columns))

    def scan(self, **measures: Measure) -> "OrderedGroups":
        """Add one column per measure. Later scans can reference columns added by earlier ones."""
        # Evaluate group-level measures first so that subgroup windows can reuse their partitioning.
        sorted_measures = sorted(measures.items(), key=lambda item: item[1].subgroup)
        measures_by_keys = {
            (*self._keys, *sub): dict(items)
            for sub, items in groupby(sorted_measures, lambda item: item[1].subgroup)
        }

        def apply_windows(df: DataFrame, *slice_cols: str) -> DataFrame:
            for keys, batch in measures_by_keys.items():
                df = df.withColumns(
                    {
                        name: _window_expression(m, [*keys, *slice_cols], self._order)
                        for name, m in batch.items()
                    }
                )
            return df

        unskewed_df = None if self._ordinary is None else apply_windows(self._ordinary)
        if self._sliced is None:
            return replace(self, _ordinary=unskewed_df)
        # Skip materialisation on the first scan of a global ordering, where it would only copy the input.
        source_df = (
            materialize(self._sliced) if self._keys or self._scanned else self._sliced
        )
        sliced_df = apply_windows(
            repartition_by_task_size(
                source_df, [*self._keys, _SLICE_COLUMN], self._sliced_count
            ),
            _SLICE_COLUMN,
        )
        for keys, batch in measures_by_keys.items():
            sliced_df = self._with_carries(sliced_df, source_df, keys, batch)
        return replace(self, _ordinary=unskewed_df, _sliced=sliced_df, _scanned=True)

    def _changed(self, transform: Callable[[DataFrame], DataFrame]) -> "OrderedGroups":
        unskewed_df, sliced_df = (
            None if df is None else transform(df)
            for df in (self._ordinary, self._sliced)
        )
        return replace(self, _ordinary=unskewed_df, _sliced=sliced_df)

    def _with_carries(
        self,
        df: DataFrame,
        source_df: DataFrame,
        keys: tuple[str, ...],
        measures: dict[str, Measure],
    ) -> DataFrame:
        carry_measures = {
            f"_carry_{name}": measure for name, measure in measures.items()
        }
        summary_df = source_df.groupBy(*keys, _SLICE_COLUMN).agg(
            F.min(self._order[0]).alias("_slice_start"),
            (-col(_SLICE_COLUMN)).alias("_slice_reversed"),
            *[
                _slice_summary(measure, self._order).alias(name)
                for name, measure in carry_measures.items()
            ],
        )
        carry_df = summary_df.select(
            *keys,
            _SLICE_COLUMN,
            *[
                _carry_in(m, name, keys).alias(name)
                for name, m in carry_measures.items()
            ],
        )
        # Group-level carry-ins can be broadcast (at most three slices per cut point); subgroup cardinality must be measured.
        carry_df = (
            broadcast(carry_df)
            if keys == self._keys
            else materialize_for_join(carry_df)
        )
        merged_cols = {
            name: m.reducer.merge(col(name), col(f"_carry_{name}"))
            for name, m in measures.items()
        }
        return (
            equi_join(df, carry_df, [*keys, _SLICE_COLUMN], null_safe=True)
            .withColumns(merged_cols)
            .drop(*carry_measures)
        )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive zero-based row numbers within each group, or globally if ``keys`` is empty."""
    return OrderedGroups.of(df, keys, order_by).scan(**{output_col: row_index()}).rows


def top_k(
    df: DataFrame,
    keys: Sequence[ColumnLike],
    order_by: Sequence[ColumnLike],
    k: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group with a one-based rank.

    Spark keeps only ``k`` rows per group in each map task (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so hot groups are reduced before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, rank).filter(col(output_col) <= k)
