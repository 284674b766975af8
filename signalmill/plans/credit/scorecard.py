"""Credit scorecard pipeline that estimates default probabilities from loans and their activity logs."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod

from signalmill.functions.codes import first_matching_rule
from signalmill.models.scorecard import ScorecardBins, ScorecardModel, ScorecardRules
from signalmill.operators.evaluation import binary_metrics
from signalmill.plans.credit.activity import with_lookback_features
from signalmill.plans.credit.inputs import has_outcome, read_loans
from signalmill.plans.credit.preparation import with_normalized_text
from signalmill.runtime import map_concurrently, create_local_dataframe
from signalmill.sources.tables import read_table
from signalmill.sources.workspace import Workspace


def _build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_lookback_features(
        read_loans(spark, data_dir), read_table(spark, data_dir, "loan_logs")
    )


def _assign_splits(loans: DataFrame) -> DataFrame:
    split = first_matching_rule(
        {"test": ~has_outcome(), "valid": pmod("loan_id", lit(5)) < 2}, "train"
    )
    return (
        loans.withColumn("split", split)
        .withColumnRenamed("target", "label")
        .drop("listing_date")
    )


def _write_reports(
    workspace: Workspace, bins: ScorecardBins, model: ScorecardModel, scores: DataFrame
) -> None:
    spark = workspace.spark
    reports = {
        "dropped": create_local_dataframe(
            spark,
            (bins.dropped | model.dropped).items(),
            "feature string, reason string",
        ),
        "inflation": create_local_dataframe(
            spark, model.inflation.items(), "feature string, vif double"
        ),
        "validation": lambda: binary_metrics(
            scores.filter("split = 'valid'"), "prob", "label"
        ),
    }
    if model.logit:
        reports["coefficients"] = model.logit.table(spark)
    map_concurrently(spark, lambda name: workspace.report(name, reports[name]), reports)


def credit_scorecard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: Mapping[str, object] | None = None,
) -> DataFrame:
    """Fit a scorecard on loans and their activity logs, and return each loan's probability of default.

    About 40% of labelled loans are held out for validation. Each stage (``derived``, ``cleaned``, ``bins``,
    ``encoded``, ``model``) is saved and reloaded by the next, so reruns resume and the scores match the saved
    scorecard. ``reports`` contains dropped features, coefficients, variance inflation factors and validation metrics.
    ``thresholds`` overrides fields of :class:`signalmill.models.scorecard.ScorecardRules`.
    """
    workspace = Workspace.open(
        spark, "credit_scorecard", output_dir, thresholds=thresholds
    )
    rules = ScorecardRules(**(thresholds or {}))
    is_train = col("split") == "train"

    derived = workspace.table("derived", lambda: _build_features(spark, data_dir))
    cleaned = workspace.table("cleaned", _assign_splits(with_normalized_text(derived)))

    train = cleaned.filter(is_train).drop("loan_id", "split")
    bins = workspace.model(
        "bins", ScorecardBins, lambda: ScorecardBins.fit(train, rules), reload=True
    )
    encoder = bins.candidates
    encoded = workspace.table(
        "encoded",
        encoder.transform(cleaned).select("loan_id", "split", "label", *encoder.bins),
    )

    fit_model = partial(ScorecardModel.fit, encoded.filter(is_train), encoder, rules)
    model = workspace.model("model", ScorecardModel, fit_model, reload=True)
    scores = encoded.withColumn("prob", model.probability())
    _write_reports(workspace, bins, model, scores)
    return scores.select("loan_id", "split", "prob")


def score_new_loans(
    spark: SparkSession, data_dir: str, scorecard_dir: str
) -> DataFrame:
    """Return ``(loan_id, prob)`` for new applications, using only the artifacts saved by :func:`credit_scorecard`."""
    model = ScorecardModel.load(f"{scorecard_dir}/model")
    encoder = ScorecardBins.load(f"{scorecard_dir}/bins").encoder.only(model.features)
    encoded = encoder.transform(with_normalized_text(_build_features(spark, data_dir)))
    return encoded.select("loan_id", model.probability().alias("prob"))
