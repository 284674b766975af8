"""Group statistics, breakdowns, histograms and sketches. All of them pre-aggregate before shuffling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    posexplode,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    var_samp,
    when,
)

from signalmill.functions.codes import recode
from signalmill.functions.columns import alias_columns
from signalmill.functions.numeric import int_div, fill_null
from signalmill.operators.joins import left_join_tables
from signalmill.runtime import map_concurrently
from signalmill.sources.storage import materialize_for_join


def attach_group_statistics(
    df: DataFrame, aggregations: Mapping[tuple[str, ...], Mapping[str, Column]]
) -> DataFrame:
    """Add group-level aggregates, such as counts, distinct counts or means, to every row.

    This aggregates and joins back instead of using window functions, so a hot key's rows never end up in one task.
    Rows with a null key get nulls.
    """

    def aggregate_by(keys: tuple[str, ...]) -> tuple[tuple[str, ...], DataFrame]:
        return keys, materialize_for_join(
            df.groupBy(*keys).agg(*alias_columns(**aggregations[keys]))
        )

    return left_join_tables(
        df, map_concurrently(df.sparkSession, aggregate_by, aggregations)
    )


def summarize_group_counts(
    df: DataFrame, keys: Sequence[str], subgroup_col: str, prefix: str
) -> DataFrame:
    """Return each key's mean, min, max and sample variance of row counts per non-null value of ``subgroup_col``."""
    agg_funcs = {"mean": avg, "min": F.min, "max": F.max, "variance": var_samp}
    counts_df = df.dropna(subset=[subgroup_col]).groupBy(*keys, subgroup_col).count()
    return counts_df.groupBy(*keys).agg(
        *[func("count").alias(f"{prefix}_{name}") for name, func in agg_funcs.items()]
    )


def rate_breakdown(
    events_df: DataFrame, dimensions: Sequence[Sequence[str]], label_col: str
) -> DataFrame:
    """Compute ``(dimension, level, events, positives, rate)`` for multiple dimensions in one pass.

    Names and levels of multi-column dimensions are concatenated with ``|``. Null levels are reported as ``missing``.
    """
    columns = list(
        dict.fromkeys(column for dimension in dimensions for column in dimension)
    )
    names_by_grouping_id = {
        sum(
            1 << bit
            for bit, column in enumerate(reversed(columns))
            if column not in dimension
        ): "|".join(dimension)
        for dimension in dimensions
    }
    counts_df = events_df.groupingSets(
        [list(dimension) for dimension in dimensions], *columns
    ).agg(
        *alias_columns(
            _set=F.grouping_id(),
            events=count("*"),
            positives=count_if(col(label_col) == 1),
        )
    )
    level_exprs = [
        when(
            col("_set") == grouping_id,
            concat_ws(
                "|", *[fill_null(col(c).cast("string"), "missing") for c in dimension]
            ),
        )
        for grouping_id, dimension in zip(names_by_grouping_id, dimensions)
    ]
    return counts_df.select(
        *alias_columns(
            dimension=recode("_set", names_by_grouping_id),
            level=coalesce(*level_exprs),
            events="events",
            positives="positives",
        ),
        (col("positives") / col("events")).alias("rate"),
    )


def equal_width_histogram(
    counts_df: DataFrame, key: str, value_col: str, num_bins: int
) -> DataFrame:
    """Compute ``(key, bin, lower_edge, upper_edge, events, cumulative_share)`` from ``(key, value, count)`` rows.

    Each key's range of integer values is split into equal-width bins. The maximum falls in the last bin, and empty
    bins are included.
    """
    min_value = col("_low")
    value_range = col("_high") - col("_low")
    ranges_df = counts_df.groupBy(key).agg(
        *alias_columns(_low=F.min(value_col).cast("long"), _high=F.max(value_col))
    )
    bin_index = when(col(value_col) == col("_high"), num_bins - 1).otherwise(
        int_div(num_bins * (col(value_col) - min_value), value_range)
    )
    bin_counts = array(
        *[
            F.sum(when(col("_bin") == index, col("count")).otherwise(0))
            for index in range(num_bins)
        ]
    )
    grouped = (
        counts_df.join(ranges_df, key)
        .withColumn("_bin", bin_index)
        .groupBy(*ranges_df.columns)
    )
    exploded_df = grouped.agg(
        *alias_columns(_bins=bin_counts, _total=F.sum("count"))
    ).select("*", posexplode("_bins"))
    return exploded_df.select(
        key,
        *alias_columns(
            bin="pos",
            lower_edge=min_value + col("pos") * value_range / num_bins,
            upper_edge=min_value + (col("pos") + 1) * value_range / num_bins,
            events="col",
            cumulative_share=F.sum("col").over(
                Window.partitionBy(*ranges_df.columns).orderBy("pos")
            )
            / col("_total"),
        ),
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return ``(column_name, value, count, share)`` for values that make up at least ``min_share`` of a column.

    Candidates are selected from a sample and then counted over all rows, so the long tail of values is never
    shuffled. A frequent value is expected at least 400 times in the sample and needs 200 to become a candidate, so
    the probability of missing it is below 1e-21. Reported counts are exact.
    """
    row_count = df.count()
    fraction = min(1.0, 400 / max(row_count * min_share, 1))

    def unpivot_columns(wide_df: DataFrame) -> DataFrame:
        return wide_df.unpivot([], list(columns), "column_name", "value")

    sample_counts_df = (
        unpivot_columns(df.select(*columns).sample(fraction, seed=0))
        .groupBy("column_name", "value")
        .count()
    )
    candidates = [
        row.value
        for row in sample_counts_df.filter(
            col("count") >= row_count * min_share * fraction / 2
        ).collect()
    ]
    counts_df = (
        unpivot_columns(df)
        .filter(col("value").isin(candidates))
        .groupBy("column_name", "value")
        .count()
    )
    return counts_df.withColumn("share", col("count") / row_count).filter(
        col("share") >= min_share
    )


def estimate_distinct_reach(
    events_df: DataFrame,
    keys: Sequence[str],
    day_col: str,
    id_col: str,
    lg_nom_entries: int = 13,
) -> DataFrame:
    """Return exact ``events`` and estimated daily (``that_day``) and cumulative (``so_far``) distinct ids per key and day.

    Theta sketches keep the ``2 ** lg_nom_entries`` smallest hashes. They are exact up to that many ids, with a relative
    error of about ``2 ** (-lg_nom_entries / 2)`` above it, and are unaffected by duplicates or row order.
    """
    daily_df = events_df.groupBy(*keys, day_col).agg(
        *alias_columns(
            events=count("*"), _sketch=theta_sketch_agg(id_col, lg_nom_entries)
        )
    )
    cumulative_sketch = theta_union_agg("_sketch", lg_nom_entries).over(
        Window.partitionBy(*keys).orderBy(day_col)
    )
    estimates = alias_columns(
        that_day=theta_sketch_estimate("_sketch"),
        so_far=theta_sketch_estimate(cumulative_sketch),
    )
    return daily_df.select(*keys, day_col, "events", *estimates)
