"""Exact model evaluation metrics. ``by`` lists the columns to group the results by, such as the model."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    var_pop,
    when,
)

from signalmill.functions.columns import ColumnLike, as_column, alias_columns
from signalmill.functions.numeric import clip, indicator, safe_divide
from signalmill.functions.special import student_two_sided
from signalmill.operators.ordered import (
    OrderedGroups,
    group_sum,
    number_rows,
    running_sum,
)
from signalmill.operators.reshape import melt_numeric_columns
from signalmill.runtime import create_local_dataframe
from signalmill.sources.storage import materialize

LOSS_CLIP = 1e-15
MIN_P_VALUE = 1e-12


def _negative_log_likelihood(probability: Column) -> Column:
    return -log(clip(probability, LOSS_CLIP, 1 - LOSS_CLIP))


def log_loss(score: ColumnLike, label: ColumnLike) -> Column:
    """Return an aggregate expression for the mean negative log-likelihood of the true label."""
    score = as_column(score)
    return avg(
        _negative_log_likelihood(
            when(as_column(label) == 1, score).otherwise(1 - score)
        )
    )


def threshold_counts(
    scored_df: DataFrame, score: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows labelled 0 or 1 at each distinct score (``threshold``), as input to the ranking metrics.

    ``hits`` and ``misses`` count the positives and negatives with that score, ``true_positives`` and
    ``false_positives`` count those at or above it, and ``positives`` and ``negatives`` are the totals.
    """
    counts_df = (
        scored_df.filter(col(label).isin(0, 1))
        .groupBy(*by, col(score).alias("threshold"))
        .agg(
            *alias_columns(
                hits=count_if(col(label) == 1), misses=count_if(col(label) == 0)
            )
        )
    )
    descending_groups = OrderedGroups.of(
        materialize(counts_df).withColumn("_falling", -col("threshold")),
        by,
        ["_falling"],
    )
    return descending_groups.scan(
        true_positives=running_sum("hits"),
        false_positives=running_sum("misses"),
        positives=group_sum("hits"),
        negatives=group_sum("misses"),
    ).rows.drop("_falling")


def _curve_rates() -> dict[str, Column]:
    predicted_positives = col("true_positives") + col("false_positives")
    return {
        "recall": safe_divide("true_positives", "positives"),
        "false_positive_rate": safe_divide("false_positives", "negatives"),
        "precision": safe_divide("true_positives", predicted_positives),
        "f1": safe_divide(
            2 * col("true_positives"), predicted_positives + col("positives")
        ),
    }


def roc_pr_curves(
    scored_df: DataFrame, score: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return every point of the ROC and precision-recall curves."""
    counts_df = threshold_counts(scored_df, score, label, by)
    return counts_df.select(
        *by,
        "threshold",
        "true_positives",
        "false_positives",
        *alias_columns(**_curve_rates()),
    )


def binary_metrics(
    scored_df: DataFrame, score: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute AUC, accuracy ratio, KS, average precision, log loss, base-rate log loss, RMSE, MAE and R-squared.

    Metrics that require both classes are null when only one is present.
    """
    positive_count = col("hits")
    negative_count = col("misses")
    threshold = col("threshold")
    rates = _curve_rates()
    instances = F.sum(positive_count + negative_count)
    base_rate = F.sum(positive_count) / instances

    def mean_loss(positive_loss: Column, negative_loss: Column) -> Column:
        return (
            F.sum(positive_count * positive_loss + negative_count * negative_loss)
            / instances
        )

    auc = safe_divide(
        F.sum(negative_count * (col("true_positives") - positive_count / 2)),
        F.sum(positive_count).cast("double") * F.sum(negative_count),
    )
    mse = mean_loss((1 - threshold) ** 2, threshold**2)
    metrics = alias_columns(
        instances=instances,
        positives=F.sum(positive_count),
        auc=auc,
        accuracy_ratio=2 * auc - 1,
        ks=F.max(rates["recall"] - rates["false_positive_rate"]),
        average_precision=when(
            F.sum(negative_count) > 0,
            safe_divide(
                F.sum(positive_count * rates["precision"]), F.sum(positive_count)
            ),
        ),
        log_loss=mean_loss(
            _negative_log_likelihood(threshold), _negative_log_likelihood(1 - threshold)
        ),
        baseline_log_loss=base_rate * _negative_log_likelihood(base_rate)
        + (1 - base_rate) * _negative_log_likelihood(1 - base_rate),
        rmse=sqrt(mse),
        mae=mean_loss(F.abs(1 - threshold), F.abs(threshold)),
        r2=1 - safe_divide(mse, base_rate * (1 - base_rate)),
    )
    return threshold_counts(scored_df, score, label, by).groupBy(*by).agg(*metrics)


def mean_group_auc(
    scored_df: DataFrame, score: str, label: str, group: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the unweighted mean AUC (``group_auc``) over the ``groups`` that contain both classes."""
    group_metrics_df = binary_metrics(scored_df, score, label, [*by, group])
    return group_metrics_df.groupBy(*by).agg(
        *alias_columns(groups=count("auc"), group_auc=avg("auc"))
    )


def first_hit_metrics(
    scored_df: DataFrame,
    score: str,
    label: str,
    query: str,
    tie_breaker: str,
    k: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``hit_rate`` at ``k`` and mean ``reciprocal_rank`` over the ``queries`` with at least one positive."""
    ranked_df = number_rows(
        scored_df.withColumn("_falling", -col(score)),
        [*by, query],
        ["_falling", tie_breaker],
        "_at",
    )
    first_hit_df = ranked_df.groupBy(*by, query).agg(
        F.min(when(col(label) == 1, col("_at") + 1)).alias("_rank")
    )
    rank = col("_rank")
    return first_hit_df.groupBy(*by).agg(
        *alias_columns(
            queries=count(rank),
            hit_rate=avg((rank <= k).cast("int")),
            reciprocal_rank=avg(1 / rank),
        )
    )


def confusion_matrix(
    df: DataFrame, label: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``count`` of each observed pair of true and predicted classes."""
    return df.groupBy(*by, label, predicted).count()


def hit_rates(ranked_df: DataFrame, label: str, predicted: str, k: int) -> DataFrame:
    """Compute the number of ``cases`` and ``hit_rate_<n>`` for n from 1 to ``k``, given predictions with a ``rank``."""
    is_hit = col(predicted) == col(label)
    num_cases = count_if(col("rank") == 1)
    rates = {
        f"hit_rate_{n}": safe_divide(count_if(is_hit & (col("rank") <= n)), num_cases)
        for n in range(1, k + 1)
    }
    return ranked_df.agg(*alias_columns(cases=num_cases, **rates))


def class_report(
    df: DataFrame, label: str, predicted: str, classes: Sequence, by: Sequence[str] = ()
) -> DataFrame:
    """Compute support, precision, recall and F1 per class, plus overall accuracy. Undefined ratios are 0."""

    def count_outcomes(class_label: object) -> Column:
        is_actual = col(label) == class_label
        is_predicted = col(predicted) == class_label
        conditions = {
            "support": is_actual,
            "predicted": is_predicted,
            "correct": is_actual & is_predicted,
        }
        return struct(
            lit(class_label).alias(label),
            *[
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ],
        )

    summary_df = df.groupBy(*by).agg(
        *alias_columns(
            _classes=array(*map(count_outcomes, classes)),
            accuracy=avg(indicator(col(label) == col(predicted))),
        )
    )
    rates = alias_columns(
        precision=safe_divide("correct", "predicted", 0),
        recall=safe_divide("correct", "support", 0),
        f1=safe_divide(2 * col("correct"), col("support") + col("predicted"), 0),
    )
    per_class_df = summary_df.select(*by, "accuracy", inline("_classes"))
    return per_class_df.select(
        *by, label, "support", "predicted", "correct", *rates, "accuracy"
    )


def regression_metrics(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute RMSE, MAE, RMSLE and R-squared for numeric predictions."""
    error = col(predicted) - col(actual)
    metrics = alias_columns(
        instances=count(error),
        rmse=sqrt(avg(error**2)),
        mae=avg(F.abs(error)),
        rmsle=sqrt(avg((log1p(predicted) - log1p(actual)) ** 2)),
        r2=1 - safe_divide(avg(error**2), var_pop(actual)),
    )
    return df.groupBy(*by).agg(*metrics)


def pooled_t_test(
    units_df: DataFrame,
    metrics: Sequence[str],
    arm: str,
    arms: tuple[str, str] = ("A", "B"),
) -> DataFrame:
    """Run a pooled two-sample t-test on each metric, given one row per unit. Only per-arm moments are collected."""
    moments_df = (
        melt_numeric_columns(units_df.filter(col(arm).isin(*arms)), metrics, keep=[arm])
        .dropna(subset=["value"])
        .groupBy("feature", arm)
        .agg(
            *alias_columns(units=count("*"), mean=avg("value")),
            when(F.min("value") < F.max("value"), var_pop("value"))
            .otherwise(0.0)
            .alias("variance"),
        )
    )
    moments = {(row.feature, row[arm]): row for row in moments_df.collect()}
    empty_moments = Row(units=0, mean=None, variance=0.0)

    def run_t_test(metric: str) -> tuple:
        a, b = (moments.get((metric, name), empty_moments) for name in arms)
        dof = a.units + b.units - 2
        sum_of_squares = a.units * a.variance + b.units * b.variance
        t = p_value = None
        if a.units and b.units and dof >= 1 and sum_of_squares > 0:
            t = (a.mean - b.mean) / math.sqrt(
                sum_of_squares / dof * (1 / a.units + 1 / b.units)
            )
            p_value = max(student_two_sided(t, dof), MIN_P_VALUE)
        return metric, a.units, b.units, a.mean, b.mean, dof, t, p_value

    schema = """metric string, units_a bigint, units_b bigint, mean_a double, mean_b double,
                degrees bigint, t double, p_value double"""
    return create_local_dataframe(
        units_df.sparkSession, map(run_t_test, metrics), schema
    )
