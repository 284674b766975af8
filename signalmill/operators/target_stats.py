"""Target encodings designed to keep a row's own label from leaking into its features."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    get,
    lit,
    posexplode,
    replace,
    size,
    sort_array,
    struct,
    trim,
    when,
)

from signalmill.functions.columns import alias_columns
from signalmill.functions.numeric import indicator, fill_null, safe_divide, total
from signalmill.functions.special import digamma
from signalmill.operators.skew import KeyProfile, skew_join
from signalmill.sources.state import JsonStateMixin
from signalmill.sources.storage import materialize, materialize_for_join

MISSING_RATE = -1


def target_encode(
    df: DataFrame,
    train_df: DataFrame,
    keys: Sequence[str],
    label: str,
    output_col: str,
    shrinkage: float = 0.0,
) -> DataFrame:
    """Add the mean training label per key as ``output_col``, and an ``<output_col>_unseen`` flag for keys without one.

    Unseen keys get the global training mean. ``shrinkage`` smooths each key with that many pseudo-observations of it.
    """
    sums_df = materialize(
        train_df.groupBy(*keys).agg(
            *alias_columns(_sum=F.sum(label), _rows=F.count(label))
        )
    )
    global_mean = lit(
        sums_df.agg(safe_divide(F.sum("_sum"), F.sum("_rows"))).first()[0]
    ).cast("double")
    means_df = sums_df.select(
        *keys,
        safe_divide(
            col("_sum") + shrinkage * global_mean, col("_rows") + shrinkage
        ).alias(output_col),
    )
    encoded_cols = {
        f"{output_col}_unseen": col(output_col).isNull(),
        output_col: coalesce(output_col, global_mean),
    }
    return skew_join(df, means_df, keys).withColumns(encoded_cols)


def with_out_of_fold_counts(
    df: DataFrame,
    train_df: DataFrame,
    keys: Sequence[str],
    label: str,
    num_folds: int,
    prefix: str,
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Add out-of-fold ``<prefix>_positives``, ``_negatives`` and ``_rate`` columns for each row's key.

    Both DataFrames need a zero-based ``fold`` column; a row with a null fold uses all training rows. If the key
    is null or has no out-of-fold training rows, all three columns are MISSING_RATE.
    """
    label_values = {"_positives": 1, "_negatives": 0}

    def count_per_fold(label_value: int) -> Column:
        """Return an array of the label's count in each fold, followed by the total."""
        counts = [
            count_if((col("fold") == fold) & (col(label) == label_value))
            for fold in range(num_folds)
        ]
        return array(*counts, total(counts))

    counts_df = materialize_for_join(
        train_df.groupBy(*keys).agg(
            *[count_per_fold(value).alias(name) for name, value in label_values.items()]
        )
    )
    positives, negatives = (
        get(name, num_folds) - fill_null(get(name, "fold"), 0) for name in label_values
    )
    features = {
        "positives": positives,
        "negatives": negatives,
        "rate": safe_divide(positives, positives + negatives),
    }
    has_counts = positives + negatives > 0
    return (
        skew_join(df, counts_df, keys, profile=profile)
        .withColumns(
            {
                f"{prefix}_{name}": when(has_counts, value).otherwise(MISSING_RATE)
                for name, value in features.items()
            }
        )
        .drop(*label_values)
    )


def leave_one_out_lists(
    pairs_df: DataFrame, entity_col: str, item_col: str, label: str
) -> DataFrame:
    """Add leave-one-out ``positive_items``, ``negative_items`` and ``rate`` columns to distinct (entity, item) pairs.

    The lists are ascending and space-separated. Each is built once per entity and is bounded by the catalogue
    size. Each pair then removes its own item from the list, which avoids a self-join.
    """
    label_values = {"positive": 1, "negative": 0}

    def pad_with_spaces(text: Column) -> Column:
        return concat(lit(" "), text, lit(" "))

    def collect_items(label_value: int) -> Column:
        items = sort_array(collect_list(when(col(label) == label_value, col(item_col))))
        return struct(
            *alias_columns(
                text=pad_with_spaces(array_join(items.cast("array<string>"), " ")),
                size=size(items),
            )
        )

    lists_df = materialize_for_join(
        pairs_df.groupBy(entity_col).agg(
            *[collect_items(value).alias(name) for name, value in label_values.items()]
        )
    )
    current_item = pad_with_spaces(col(item_col).cast("string"))
    positives, negatives = (
        col(f"{name}.size") - indicator(col(label) == value)
        for name, value in label_values.items()
    )
    return skew_join(pairs_df, lists_df, [entity_col]).select(
        *pairs_df.columns,
        *[
            trim(replace(f"{name}.text", current_item, lit(" "))).alias(f"{name}_items")
            for name in label_values
        ],
        safe_divide(positives, positives + negatives, MISSING_RATE).alias("rate"),
    )


@dataclass(frozen=True)
class BetaPrior(JsonStateMixin):
    """A Beta prior over per-key rates, which shrinks the rates of rare keys towards the prior mean."""

    alpha: float = 1.0
    beta: float = 1.0

    @classmethod
    def fit(
        cls,
        counts_df: DataFrame,
        events_col: str,
        positives_col: str,
        tolerance: float = 1e-8,
        max_steps: int = 10_000,
    ) -> "BetaPrior":
        """Maximise the beta-binomial likelihood by Minka's fixed-point iteration, starting from (1, 1).

        Each sum in the iteration depends only on how many keys have a given count. There are fewer than
        ``sqrt(2 N)`` distinct positive counts that add up to at most N, so the three histograms (positives,
        negatives and events) are small enough to collect for any log, and the iteration runs entirely on the driver.
        """
        count_array = array(
            positives_col, col(events_col) - col(positives_col), events_col
        )
        histograms_df = (
            counts_df.select(posexplode(count_array))
            .where("col > 0")
            .groupBy("pos", "col")
            .count()
        )
        count_type, count, num_keys = (
            histograms_df.toPandas()
            .sort_values(["pos", "col"])
            .to_numpy(dtype=np.int64)
            .T
        )
        if not {0, 1} <= set(count_type):
            return cls()
        params = np.ones(2)
        for _ in range(max_steps):
            pseudo_counts = np.append(params, params.sum())
            psi = digamma(
                np.concatenate([pseudo_counts, count + pseudo_counts[count_type]])
            )
            sums = np.bincount(count_type, num_keys * (psi[3:] - psi[count_type]))
            next_params = params * sums[:2] / sums[2]
            if np.abs(next_params - params).max() < tolerance:
                break
            params = next_params
        return cls(*params.tolist())

    def rate(self, events_col: str, positives_col: str) -> Column:
        """Return the posterior mean rate. A key without counts gets the prior mean."""
        return (fill_null(positives_col, 0) + self.alpha) / (
            fill_null(events_col, 0) + self.alpha + self.beta
        )
