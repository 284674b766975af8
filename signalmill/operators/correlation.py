"""Pearson, Spearman and Kendall correlation."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    get,
    posexplode,
    sort_array,
    struct,
    transform,
)

from signalmill.functions.columns import (
    literal_array,
    alias_columns,
    quoted,
    to_sql_double,
)
from signalmill.functions.numeric import pearson
from signalmill.operators.inversions import kendall_tau
from signalmill.operators.ordered import OrderedGroups, group_sum, sum_before
from signalmill.operators.scaling import Scaler
from signalmill.operators.skew import skew_join
from signalmill.sources.storage import materialize


@dataclass(frozen=True)
class CorrelationMatrix:
    """Pearson correlation matrix of the non-constant columns of a table with no missing values."""

    names: list[str]
    values: np.ndarray
    scaler: Scaler

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "CorrelationMatrix":
        """Compute the matrix in two passes, standardising first so that large means do not cause precision loss."""
        scaler = Scaler.fit(df, columns) if columns else Scaler({})
        names = [column for column in columns if scaler.varies(column)]
        if not names:
            return cls([], np.empty((0, 0)), scaler)
        column_stats = [(quoted(name), scaler.statistics[name]) for name in names]
        z_scores_sql = ", ".join(
            f"({name} - {to_sql_double(s['mean'])}) / {to_sql_double(s['sd'])}"
            for name, s in column_stats
        )
        vectors_df = df.select(
            array_to_vector(expr(f"array({z_scores_sql})")).alias("scores")
        )
        return cls(
            names, Correlation.corr(vectors_df, "scores").first()[0].toArray(), scaler
        )

    def among(self, rows: Sequence[str], columns: Sequence[str]) -> np.ndarray:
        """Return the submatrix for the named rows and columns."""
        return self.values[
            np.ix_(
                [self.names.index(name) for name in rows],
                [self.names.index(name) for name in columns],
            )
        ]


def _ranked_pairs(
    df: DataFrame, key: str, values_col: str, num_series: int, grid: int | None
) -> DataFrame:
    """Return both values and their ranks for each row and each pair ``a < b`` of its non-null series.

    Ranks are computed over the rows where both series are non-null, so they depend on the pair. To avoid one sort
    per pair, each series' distinct values are sorted once, with a separate running count for each paired series.
    """
    series_ids = range(num_series)
    non_null_mask = transform(values_col, lambda value: value.isNotNull()).alias("_has")
    long_df = df.select(
        key, non_null_mask, posexplode(values_col).alias("series", "value")
    ).dropna(subset=["value"])
    counts_df = long_df.groupBy("series", "value").agg(
        *[expr(f"count_if(_has[{j}]) as n{j}") for j in series_ids]
    )
    measures = {f"before{j}": sum_before(f"n{j}") for j in series_ids}
    rank_templates = {"rank": "before{j} + (n{j} + 1) / 2"}
    if grid:
        measures |= {f"total{j}": group_sum(f"n{j}") for j in series_ids}
        # A value that spans a grid boundary gets its own cell, so heavily tied values never merge with neighbours.
        rank_templates["cell"] = (
            f"(before{{j}} * {grid}) div {{t}} + ((before{{j}} + n{{j}}) * {grid}) div {{t}}"
        )
    array_exprs = [
        f"array({', '.join(template.format(j=j, t=f'greatest(total{j}, 1)') for j in series_ids)}) as {name}"
        for name, template in rank_templates.items()
    ]
    cumulative_df = (
        OrderedGroups.of(materialize(counts_df), ["series"], ["value"])
        .scan(**measures)
        .rows
    )
    ranked_df = skew_join(
        long_df.drop("_has"),
        materialize(cumulative_df.selectExpr("series", "value", *array_exprs)),
        ["series", "value"],
    )
    grouped_df = ranked_df.groupBy(key).agg(
        sort_array(collect_list(struct("series", "value", *rank_templates))).alias(
            "all"
        )
    )
    exploded_df = grouped_df.selectExpr("all", "posexplode(all) as (at, x)")
    pairs_df = exploded_df.selectExpr(
        "x", "explode(slice(all, at + 2, size(all))) as y"
    )
    return pairs_df.selectExpr(
        "x.series as a",
        "y.series as b",
        "x.value as value_a",
        "y.value as value_b",
        *[f"x.{name}[y.series] as {name}_a" for name in rank_templates],
        *[f"y.{name}[x.series] as {name}_b" for name in rank_templates],
    )


def _kendall_tau_b(table: pd.DataFrame) -> pd.DataFrame:
    """Compute Kendall's tau-b from the contingency table of one pair of series."""
    counts = np.zeros((table["cell_a"].max() + 1, table["cell_b"].max() + 1))
    counts[table["cell_a"], table["cell_b"]] = table["count"]
    counts_above = counts.cumsum(axis=0) - counts
    cumulative_above = counts_above.cumsum(axis=1)
    net_concordant = (
        counts * (2 * cumulative_above - counts_above - cumulative_above[:, -1:])
    ).sum()
    untied_pairs = [
        (margin * (counts.sum() - margin)).sum() / 2
        for margin in (counts.sum(axis=0), counts.sum(axis=1))
    ]
    tau = (
        net_concordant / np.sqrt(untied_pairs[0] * untied_pairs[1])
        if all(untied_pairs)
        else None
    )
    return table[["a", "b"]].head(1).assign(kendall=tau)


def pairwise_correlations(
    df: DataFrame,
    key: str,
    values_col: str,
    names: Sequence[str],
    kendall: bool = False,
    grid: int | None = None,
) -> DataFrame:
    """Return ``(a, b, rows, pearson, spearman)`` for each overlapping pair of series, using pairwise-complete rows.

    ``values_col`` is an array column with one element per name, null for missing values. Ties get their mean rank.
    ``kendall`` adds the exact tau-b. Setting ``grid`` approximates it with less shuffling by bucketing the ranks
    into that many cells per axis, which treats about one in ``grid`` row pairs as a tie.
    """
    pairs_df = _ranked_pairs(
        df, key, values_col, max(len(names), 1), grid if kendall else None
    )
    pairs_df = materialize(pairs_df) if kendall else pairs_df
    result_df = pairs_df.groupBy("a", "b").agg(
        *alias_columns(
            rows=count("*"),
            pearson=pearson("value_a", "value_b"),
            spearman=pearson("rank_a", "rank_b"),
        )
    )
    if kendall and not grid:
        result_df = result_df.join(
            kendall_tau(pairs_df, ["a", "b"], "value_a", "value_b"), ["a", "b"]
        )
    elif kendall:
        contingency_df = pairs_df.groupBy("a", "b", "cell_a", "cell_b").count()
        result_df = result_df.join(
            contingency_df.groupBy("a", "b").applyInPandas(
                _kendall_tau_b, "a int, b int, kendall double"
            ),
            ["a", "b"],
        )
    return result_df.withColumns(
        {side: get(literal_array(names, "string"), side) for side in "ab"}
    )
