"""Blend and calibrate scores from multiple models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod, substring_index, when

from signalmill.functions.codes import first_matching_rule
from signalmill.functions.columns import alias_columns
from signalmill.functions.numeric import fill_null
from signalmill.operators.blending import LinearBlend, mean_blends, rank_blend
from signalmill.operators.calibration import calibrate
from signalmill.operators.evaluation import mean_group_auc
from signalmill.plans.scores.inputs import (
    MODEL_WEIGHTS,
    is_valid_probability,
    read_scores,
)
from signalmill.runtime import run_concurrently
from signalmill.sources.files import read_csv
from signalmill.sources.storage import materialize
from signalmill.sources.tables import read_table
from signalmill.sources.workspace import Workspace

EXPECTED_CONVERSION_RATE = 0.0273


def score_blend_submission(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    weights: Mapping[str, float] = MODEL_WEIGHTS,
) -> DataFrame:
    """Blend the CSV scores in ``<input_dir>/<model>/`` with five methods and write the weighted mean as the submission.

    Also reports the number of invalid probabilities and of instances that lack a valid score from some model.
    """
    workspace = Workspace.open(
        spark, "score_blend_submission", output_dir, weights=weights
    )
    raw_scores = read_csv(
        spark,
        f"{input_dir}/*/*.csv*",
        "instance_id bigint, prob double",
        path_column="path",
    )
    raw_scores = raw_scores.withColumn(
        "model_name", substring_index(substring_index("path", "/", -2), "/", 1)
    ).drop("path")
    scores = materialize(raw_scores.filter(col("model_name").isin(*weights)).distinct())
    means = mean_blends(
        scores.filter(is_valid_probability()),
        "instance_id",
        "model_name",
        "prob",
        weights,
    )
    columns = alias_columns(
        prob="weighted",
        mean_prob="arithmetic",
        geometric_prob="geometric",
        logit_prob="log_odds",
    )
    blends = workspace.table(
        "blends", means.select("instance_id", "models", *columns, "vote")
    )
    score_counts = scores.groupBy("instance_id").agg(
        *alias_columns(given=count("*"), usable=count_if(is_valid_probability()))
    )
    quality_metrics = alias_columns(
        unusable_scores=fill_null(F.sum(col("given") - col("usable")), 0),
        incomplete_instances=count_if(col("usable") < len(weights)),
    )
    run_concurrently(
        spark,
        lambda: workspace.report("inputs", score_counts.agg(*quality_metrics)),
        lambda: workspace.csv(
            "submission", blends.select("instance_id", "prob"), ["instance_id"], "gzip"
        ),
    )
    return blends


def rank_average_blend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Blend models by rank averaging, which suits scores on different scales when the metric is AUC."""
    workspace = Workspace.open(spark, "rank_average_blend", output_dir)

    def build() -> DataFrame:
        return rank_blend(
            read_scores(spark, data_dir), "instance_id", "model_name", "prob"
        ).withColumnRenamed("blend", "prob")

    blend = workspace.table("blend", build)
    workspace.csv("submission", blend.select("instance_id", "prob"), ["instance_id"])
    return blend


def holdout_linear_blend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Sequence[str] = tuple(MODEL_WEIGHTS),
) -> DataFrame:
    """Fit blend weights on 30% of the labelled instances and compare the blend with its base models on the rest."""
    workspace = Workspace.open(spark, "holdout_linear_blend", output_dir, models=models)
    # max() is unaffected by duplicate rows, so there is no need to deduplicate first.
    pivot_columns = [
        F.max(when(col("model_name") == model, col("prob"))).alias(model)
        for model in models
    ]
    scores = read_table(spark, data_dir, "model_scores").filter(
        is_valid_probability() & col("model_name").isin(*models)
    )
    wide_df = scores.groupBy("instance_id").agg(
        *pivot_columns,
        *alias_columns(label=F.max("label"), creative_id=F.max("creative_id")),
    )
    is_labelled = col("label").isin(0, 1)
    split = first_matching_rule(
        {"fit": is_labelled & (pmod("instance_id", lit(10)) < 3), "check": is_labelled},
        "unlabelled",
    )
    instances = workspace.table(
        "instances", wide_df.dropna(subset=list(models)).withColumn("split", split)
    )
    blend = workspace.model(
        "weights",
        LinearBlend,
        lambda: LinearBlend.fit(instances.filter("split = 'fit'"), models, "label"),
    )
    blended = instances.filter(lit(blend.rows > 0)).withColumn("blend", blend.score())
    validation_scores = blended.filter("split = 'check'").unpivot(
        ["creative_id", "label"], [*models, "blend"], "model", "score"
    )
    workspace.report(
        "check",
        lambda: mean_group_auc(
            validation_scores, "score", "label", "creative_id", ["model"]
        ),
    )
    return blended.select("instance_id", "split", col("blend").alias("score"))


def score_calibration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: float = EXPECTED_CONVERSION_RATE,
) -> DataFrame:
    """Calibrate each model's mean score to the ``target`` conversion rate with three methods, and export a CSV copy."""
    workspace = Workspace.open(spark, "score_calibration", output_dir, target=target)

    def build() -> DataFrame:
        calibrated = calibrate(
            materialize(read_scores(spark, data_dir)), "model_name", "prob", target
        )
        return calibrated.select(
            "model_name",
            "instance_id",
            "scaled_prob",
            "shifted_prob",
            "shift",
            "matched_prob",
        )

    scores = workspace.table("scores", build)
    workspace.csv("calibrated", scores)
    return scores
