"""Evaluation reports that compare models by their scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, when

from signalmill.functions.columns import alias_columns
from signalmill.functions.numeric import indicator
from signalmill.operators import evaluation
from signalmill.operators.correlation import pairwise_correlations
from signalmill.plans.scores.inputs import is_valid_probability, read_labelled_scores
from signalmill.runtime import collect_bounded, run_concurrently
from signalmill.sources.storage import materialize
from signalmill.sources.tables import read_table

MODEL_KEYS = ("model_name",)
# The agreement report has one row per pair of models, so it is impractical above this limit.
MAX_COMPARED_MODELS = 1000


def threshold_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points on each model's ROC and precision-recall curves, for threshold selection or plotting."""
    return evaluation.roc_pr_curves(
        read_labelled_scores(spark, data_dir), "prob", "label", MODEL_KEYS
    )


def model_metric_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of ranking and probability error metrics per model."""
    return evaluation.binary_metrics(
        read_labelled_scores(spark, data_dir), "prob", "label", MODEL_KEYS
    )


def group_ranking_metrics(
    spark: SparkSession, data_dir: str, depth: int = 2
) -> DataFrame:
    """Compute each model's per-ad and per-user ranking metrics, since overall AUC can mask weakness in either."""
    scores = materialize(
        read_labelled_scores(spark, data_dir, "creative_id", "user_id")
    )
    ad_metrics, user_metrics = run_concurrently(
        spark,
        lambda: evaluation.mean_group_auc(
            scores, "prob", "label", "creative_id", MODEL_KEYS
        ),
        lambda: evaluation.first_hit_metrics(
            scores, "prob", "label", "user_id", "instance_id", depth, MODEL_KEYS
        ),
    )
    column_renames = {
        "groups": "creatives",
        "queries": "users",
        "hit_rate": f"hit_rate_{depth}",
    }
    return ad_metrics.join(user_metrics, list(MODEL_KEYS)).withColumnsRenamed(
        column_renames
    )


def classification_report(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Binarise scores at ``threshold`` and report each model's precision, recall and F1 per class."""
    predictions = read_labelled_scores(spark, data_dir).withColumn(
        "decision", indicator(col("prob") >= threshold)
    )
    return evaluation.class_report(predictions, "label", "decision", [0, 1], MODEL_KEYS)


def score_agreement(
    spark: SparkSession, data_dir: str, kendall_grid: int | None = None
) -> DataFrame:
    """Correlate each pair of models on the instances both scored. Less correlated models gain more from blending.

    Pearson, Spearman and Kendall correlations are exact by default. Set ``kendall_grid`` (e.g. 512) for a faster
    approximation of Kendall's tau with a small error.
    """
    scores = read_table(spark, data_dir, "model_scores").filter(is_valid_probability())
    models = sorted(
        row[0]
        for row in collect_bounded(
            scores.select(*MODEL_KEYS).distinct(), MAX_COMPARED_MODELS, "models"
        )
    )
    probs = array(
        *[F.max(when(col("model_name") == model, col("prob"))) for model in models]
    )
    wide_df = materialize(
        scores.groupBy("instance_id").agg(probs.cast("array<double>").alias("probs"))
    )
    correlations = pairwise_correlations(
        wide_df, "instance_id", "probs", models, kendall=True, grid=kendall_grid
    )
    return correlations.select(
        *alias_columns(model_a="a", model_b="b", instances="rows"),
        "pearson",
        "spearman",
        "kendall",
    )
