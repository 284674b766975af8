"""Numeric feature selection for loan default models."""

import statistics
from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from signalmill.functions.numeric import non_negative_or_null, fill_null
from signalmill.models.logit import StepwiseLogit
from signalmill.models.training import Predictor, training_set
from signalmill.models.trees import TreeEncoder, TreeModel, random_forest
from signalmill.operators.cleaning import fill_with_medians
from signalmill.operators.correlation import CorrelationMatrix
from signalmill.operators.reshape import melt_numeric_columns
from signalmill.operators.scaling import Scaler
from signalmill.operators.selection import (
    find_redundant_features,
    eliminate_collinear,
    univariate_scores,
)
from signalmill.operators.woe import WoeEncoder
from signalmill.plans.credit.inputs import (
    NO_RECORD,
    NUMERIC_FEATURES,
    read_loans,
    read_training_loans,
)
from signalmill.runtime import run_concurrently, create_local_dataframe
from signalmill.sources.workspace import Workspace


def _ranks(scores: Mapping[str, float]) -> dict[str, int]:
    return {
        name: rank
        for rank, name in enumerate(
            sorted(scores, key=lambda name: (-scores[name], name)), start=1
        )
    }


def _read_imputed_training_loans(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> DataFrame:
    loans = read_training_loans(spark, data_dir).select(
        "loan_id", col("target").alias("label"), *features
    )
    return fill_with_medians(loans, features)


def iv_correlation_selection(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = NUMERIC_FEATURES,
    min_iv: float = 0.02,
    max_correlation: float = 0.6,
) -> DataFrame:
    """Select features by information value (IV) and the correlation of their weight-of-evidence encodings.

    Each feature is marked ``weak`` (low IV), ``correlated`` (with the higher-IV feature in ``rival``) or ``kept``.
    """
    schema = "feature string, iv double, status string, rival string"
    train = read_training_loans(spark, data_dir)
    encoder = WoeEncoder.at_percentiles(train, features, "target", [NO_RECORD])
    if not encoder.saw_both_outcomes:
        return create_local_dataframe(spark, [], schema)
    feature_ivs = {name: encoder.information_value(name) for name in features}
    candidate_ivs = {name: iv for name, iv in feature_ivs.items() if iv > min_iv}
    correlated_with = find_redundant_features(
        candidate_ivs,
        CorrelationMatrix.of(encoder.transform(train), list(candidate_ivs)),
        max_correlation,
    )
    statuses = {
        name: "correlated" if other_feature else "kept"
        for name, other_feature in correlated_with.items()
    }
    return create_local_dataframe(
        spark,
        [
            (n, iv, statuses.get(n, "weak"), correlated_with.get(n))
            for n, iv in feature_ivs.items()
        ],
        schema,
    )


def vif_elimination(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = NUMERIC_FEATURES,
    max_vif: float = 5.0,
) -> DataFrame:
    """Drop collinear features, highest variance inflation factor first. Constant features are dropped at step 0."""
    matrix = CorrelationMatrix.of(
        fill_with_medians(read_loans(spark, data_dir), features), features
    )
    dropped, retained = eliminate_collinear(matrix, max_vif)
    rows = [
        *[(name, 0, None) for name in features if name not in matrix.names],
        *[
            (name, step, vif)
            for step, (name, vif) in enumerate(dropped.items(), start=1)
        ],
        *[(name, None, vif) for name, vif in retained.items()],
    ]
    return create_local_dataframe(
        spark, rows, "feature string, dropped_round int, vif double"
    )


def univariate_feature_scores(
    spark: SparkSession, data_dir: str, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Score each feature against the target by chi-square and mutual information; nulls and negatives count as 0."""
    values = melt_numeric_columns(
        read_training_loans(spark, data_dir), features, keep=["target"]
    )
    scores = univariate_scores(
        values.withColumn("value", fill_null(non_negative_or_null("value"), 0.0)),
        "target",
    )
    ranks = _ranks({name: chi_square for name, (chi_square, _) in scores.items()})
    rows = [
        (name, chi_square, ranks[name], mutual_info)
        for name, (chi_square, mutual_info) in scores.items()
    ]
    return create_local_dataframe(
        spark, rows, "feature string, chi2 double, chi2_rank int, information double"
    )


def model_feature_ranking(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = ("weblog_4", *NUMERIC_FEATURES),
    penalty: float = 0.002,
) -> DataFrame:
    """Rank features by random forest importance and report their standardised L1 logistic regression coefficients.

    Features above the median importance are marked ``selected``.
    """
    loans = _read_imputed_training_loans(spark, data_dir, features).fillna(0.0)
    encoder = TreeEncoder(list(features))
    with training_set(encoder.transform(loans), ["loan_id"]) as training_df:
        forest, lasso, scaler = run_concurrently(
            spark,
            lambda: Predictor.fit(
                random_forest(trees=40, depth=5, min_leaf=30), training_df
            ),
            lambda: Predictor.fit(
                LogisticRegression(regParam=penalty, elasticNetParam=1.0), training_df
            ).model,
            lambda: Scaler.fit(training_df, features),
        )
    weights = dict.fromkeys(features, 0.0)
    if lasso:
        weights = {
            name: float(coefficient) * scaler.statistics[name]["sd"]
            for name, coefficient in zip(features, lasso.coefficients.toArray())
        }
    importances = TreeModel(encoder, forest).importances()
    ranks = _ranks(importances)
    median = statistics.median(importances.values())
    rows = [
        (name, importance, weights[name], ranks[name], importance > median)
        for name, importance in importances.items()
    ]
    return create_local_dataframe(
        spark,
        rows,
        "feature string, importance double, weight double, rank int, selected boolean",
    )


def stepwise_logit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: Sequence[str] = NUMERIC_FEATURES,
    max_p_value: float = 0.1,
) -> DataFrame:
    """Fit a logistic regression for loan default by backward elimination and save its coefficients and p-values.

    Constant features are dropped at step 0. The result is empty if no unique finite solution exists.
    """
    schema = "term string, dropped_round int, coefficient double, std_error double"
    with training_set(
        _read_imputed_training_loans(spark, data_dir, features), ["loan_id"]
    ) as training_df:
        matrix = CorrelationMatrix.of(training_df, features)
        model = StepwiseLogit.fit(training_df, matrix.names, matrix, max_p_value)
    if model is None:
        return create_local_dataframe(spark, [], schema)
    workspace = Workspace.open(
        spark, "stepwise_logit", output_dir, features=features, max_p_value=max_p_value
    )
    workspace.table("coefficients", model.table(spark).coalesce(1))
    rows = [
        *[(name, 0, None, None) for name in features if name not in matrix.names],
        *[(name, step, None, None) for step, name in enumerate(model.dropped, start=1)],
        *[
            (term, None, coefficient, model.errors[term])
            for term, coefficient in model.coefficients.items()
        ],
    ]
    return create_local_dataframe(spark, rows, schema)
