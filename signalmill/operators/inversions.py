"""Exact Kendall correlation at any scale, counting discordant pairs without materialising them.

A subset of points that fits in one task is counted there in ``O(n log n)``. A larger one is split into quantile buckets
on both axes. Every discordant pair then falls in exactly one of three kinds of smaller subset: the same x bucket; the
same y bucket but different x buckets; or different buckets on both axes, which is resolved on a coarse grid of counts.
Each subset is processed recursively in the same way.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    grouping_id,
    lit,
    percentile_approx,
    size,
    sqrt,
    when,
)

from signalmill.functions.columns import alias_columns
from signalmill.functions.numeric import fill_null, safe_divide
from signalmill.operators.skew import equi_join, skew_join
from signalmill.sources.storage import Store, materialize, scratch_tables

TASK_POINTS = 500_000
SLABS = 64


def weighted_inversions(values: np.ndarray, weights: np.ndarray) -> float:
    """Sum ``weights[i] * weights[j]`` over all pairs with ``i < j`` and ``values[i] > values[j]``.

    Each pair is counted at the most significant bit in which the ranks of its values differ.
    """
    ranks = np.unique(values, return_inverse=True)[1]
    weights = weights.astype(float)
    total = 0.0
    for bit in reversed(range(int(ranks.max(initial=0)).bit_length())):
        set_bit_weights = weights * (ranks >> bit & 1)
        prefixes = ranks >> (bit + 1)
        prefix_sums = set_bit_weights.cumsum() - set_bit_weights
        total += (weights - set_bit_weights) @ (
            prefix_sums - prefix_sums[np.searchsorted(prefixes, prefixes)]
        )
        order = np.argsort(ranks >> bit, kind="stable")
        ranks, weights = ranks[order], weights[order]
    return total


def _axis_bucket(axis: str) -> Column:
    """Return the bucket index along ``axis``.

    A value equal to a bucket edge gets its own bucket, so heavily tied values are never mixed with their neighbours.
    """
    edges, value = col(f"{axis}_edges"), col(axis)
    edges_below = size(F.filter(edges, lambda edge: edge < value))
    return (2 * edges_below + array_contains(edges, value).cast("int")).cast("double")


def _count_discordant_pairs(
    points: DataFrame, keys: Sequence[str], store: Store
) -> DataFrame:
    """Count the ``discordant`` pairs in each group where both x and y vary.

    ``points`` must be materialised, distinct ``(x, y, weight)`` rows.
    """

    def count_subset(subset: pa.Table) -> pa.Table:
        subset = subset.sort_by([("x", "ascending"), ("y", "ascending")])
        inversions = weighted_inversions(
            subset["y"].to_numpy(), subset["weight"].to_numpy()
        )
        return (
            subset.select(keys).slice(0, 1).append_column("discordant", [[inversions]])
        )

    subset_keys, partial_counts = [*keys, "path"], []
    result_schema = points.select(
        *keys, lit(0.0).alias("discordant")
    ).schema.toNullable()
    points = points.withColumn("path", lit(""))
    max_points = max(TASK_POINTS, (2 * SLABS) ** 2)
    quantiles = [i / SLABS for i in range(1, SLABS)]
    edges = {
        f"{axis}_edges": percentile_approx(axis, quantiles, 16 * SLABS) for axis in "xy"
    }
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    while True:
        stats = points.groupBy(subset_keys).agg(
            *alias_columns(small=F.count("*") <= max_points, varies=both_vary, **edges)
        )
        stats = store(stats.filter("varies"))
        small_subsets = skew_join(
            points,
            stats.filter("small").select(subset_keys),
            subset_keys,
            "semi",
            null_safe=True,
        )
        partial_counts.append(
            small_subsets.groupBy(subset_keys).applyInArrow(count_subset, result_schema)
        )
        if stats.filter("not small").isEmpty():
            return (
                reduce(DataFrame.union, partial_counts)
                .groupBy(*keys)
                .agg(F.sum("discordant").alias("discordant"))
            )
        large_subsets = skew_join(
            points, stats.filter("not small"), subset_keys, "inner", null_safe=True
        )
        bucketed = large_subsets.withColumns(
            {"i": _axis_bucket("x"), "j": _axis_bucket("y")}
        ).selectExpr(
            "*",
            "stack(3, ' x' || i, x, y, ' y' || j, i, y, ' grid', i, j) as (step, new_x, new_y)",
        )
        point_columns = alias_columns(path=concat("path", "step"), x="new_x", y="new_y")
        points = store(
            bucketed.groupBy(*keys, *point_columns).agg(F.sum("weight").alias("weight"))
        )


def kendall_tau(rows: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Return ``(*keys, kendall)`` with Kendall's tau-b of two columns per group.

    Rows missing either value are ignored. The result is null if either column is constant.
    """
    xy_df = rows.select(
        *keys, *alias_columns(x=col(x).cast("double"), y=col(y).cast("double"))
    ).dropna(subset=["x", "y"])
    with scratch_tables(rows.sparkSession) as store:
        points = store(xy_df.groupBy(xy_df.columns).agg(F.count("*").alias("weight")))
        tie_groups = points.groupingSets(
            [[*keys, *axes] for axes in ("xy", "x", "y", "")], *keys, "x", "y"
        )
        group_size = F.sum("weight").cast("decimal(18)")
        ties = tie_groups.agg(
            *alias_columns(level=grouping_id(), twice=group_size * (group_size - 1))
        ).groupBy(*keys)
        tied_xy, tied_x, tied_y, total = (
            F.sum(when(col("level") == level, col("twice"))) for level in range(4)
        )
        ordered_pairs = {
            "untied": total - tied_x - tied_y + tied_xy,
            "apart_x": total - tied_x,
            "apart_y": total - tied_y,
        }
        pair_counts = ties.agg(
            *alias_columns(
                **{
                    name: count.cast("double") / 2
                    for name, count in ordered_pairs.items()
                }
            )
        )
        counts = equi_join(
            pair_counts,
            _count_discordant_pairs(points, list(keys), store),
            keys,
            null_safe=True,
        )
        tau = safe_divide(
            col("untied") - 2 * fill_null("discordant", 0),
            sqrt(col("apart_x") * col("apart_y")),
        )
        return materialize(counts.select(*keys, tau.alias("kendall")))
