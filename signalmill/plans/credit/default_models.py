"""Loan default models that are more flexible but less interpretable than a scorecard."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, when

from signalmill.functions.codes import recode
from signalmill.functions.columns import alias_columns
from signalmill.functions.numeric import indicator
from signalmill.models.ensembles import cross_validated_auc, refitted_scores
from signalmill.models.training import Predictor, training_set
from signalmill.models.trees import (
    TreeEncoder,
    TreeModel,
    boosted_trees,
    decision_tree,
    random_forest,
)
from signalmill.operators.blending import weighted_vote
from signalmill.operators.cleaning import Imputer
from signalmill.operators.sampling import ClassBalance, stratified_folds
from signalmill.plans.credit.inputs import (
    BASE_COLUMNS,
    NUMERIC_FEATURES,
    has_outcome,
    read_loans,
)
from signalmill.plans.credit.preparation import text_columns, with_normalized_text
from signalmill.runtime import (
    run_concurrently,
    map_concurrently,
    create_local_dataframe,
)
from signalmill.sources.storage import materialize
from signalmill.sources.workspace import Workspace


class BoostingParams(NamedTuple):
    """Hyperparameters for a gradient-boosted tree classifier."""

    max_depth: int
    trees: int
    learning_rate: float

    def booster(self) -> GBTClassifier:
        """Build the estimator, using the ``weight`` column as sample weights."""
        return boosted_trees(
            self.trees, self.max_depth, self.learning_rate, weightCol="weight"
        )


TRIALS = (
    BoostingParams(1, 12, 0.3),
    BoostingParams(2, 6, 0.3),
    BoostingParams(2, 12, 0.15),
    BoostingParams(3, 6, 0.2),
    BoostingParams(4, 4, 0.2),
)
VOTE_WEIGHTS = {"logit": 2.0, "tree": 1.0, "forest": 2.0}

_TRIAL_SCHEMA = """
    trial int, max_depth int, trees int, learning_rate double, positive_weight double, loans bigint,
    mean_auc double, min_auc double, best boolean"""


def _run_trial(
    workspace: Workspace, training_df: DataFrame, params: BoostingParams, folds: int
) -> Row:
    """Return cross-validated AUCs, partitioned by hyperparameters so they stay valid if the trial list changes."""
    partition = "/".join(
        f"{name}={value}"
        for name, value in {"folds": folds, **params._asdict()}.items()
    )
    return workspace.table(
        f"trials/{partition}",
        lambda: cross_validated_auc(training_df, params.booster(), folds),
    ).first()


def loan_default_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trials: Sequence[tuple[int, int, float]] = TRIALS,
    folds: int = 5,
) -> DataFrame:
    """Cross-validate hyperparameters for class-weighted boosted trees and return the metrics for each trial.

    Completed trials are saved to the ``trials`` table, so an interrupted search can be resumed or extended with more
    trials. The best configuration is refitted on all labelled loans, saved, and used to score the unlabelled loans.
    """
    workspace = Workspace.open(spark, "loan_default_search", output_dir)
    param_grid = [BoostingParams(*trial) for trial in dict.fromkeys(map(tuple, trials))]
    loans = with_normalized_text(read_loans(spark, data_dir))
    train = loans.filter(has_outcome())
    balance = ClassBalance.of(train, "target")
    if not balance.has_both:
        return create_local_dataframe(spark, [], _TRIAL_SCHEMA)

    text_cols = text_columns(loans)
    encoder = TreeEncoder.fit(
        train, text_cols, loans.drop(*BASE_COLUMNS, *text_cols).columns
    )
    weight = when(col("target") == 1, balance.positive_weight).otherwise(1.0)
    encoded = encoder.transform(train).select(
        "loan_id", "features", *alias_columns(label="target", weight=weight)
    )
    folds_df = materialize(stratified_folds(encoded, ["label"], "loan_id", folds))
    with training_set(folds_df, ["loan_id"]) as training_df:
        results = map_concurrently(
            spark,
            lambda params: _run_trial(workspace, training_df, params, folds),
            param_grid,
        )
        best_params, _ = max(
            zip(param_grid, results), key=lambda trial: trial[1].mean_auc or 0
        )
        best_dir = "best/" + "_".join(map(str, best_params))
        model = workspace.model(
            f"{best_dir}/model",
            TreeModel,
            lambda: TreeModel(
                encoder, Predictor.fit(best_params.booster(), training_df)
            ),
        )

    workspace.csv(
        f"{best_dir}/scores",
        model.score(loans.filter(~has_outcome()), "prob").select("loan_id", "prob"),
    )
    rows = [
        (
            trial,
            *params,
            balance.positive_weight,
            balance.total,
            result.mean_auc,
            result.min_auc,
            params == best_params,
        )
        for trial, (params, result) in enumerate(zip(param_grid, results), start=1)
    ]
    return create_local_dataframe(spark, rows, _TRIAL_SCHEMA)


def loan_vote_ensemble(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = NUMERIC_FEATURES,
    weights: Mapping[str, float] = VOTE_WEIGHTS,
) -> DataFrame:
    """Classify unlabelled loans with a voting ensemble of logistic regression, decision tree and random forest.

    All three models are class-weighted. ``hard_vote`` is the weighted majority of their predicted classes.
    ``soft_vote`` is the class with the higher weighted mean probability, and ``confidence`` is that probability.
    """
    loans = read_loans(spark, data_dir).select("loan_id", "target", *features)
    train = loans.filter(has_outcome())
    imputer, balance = run_concurrently(
        spark,
        lambda: Imputer.fit(train, median=features),
        lambda: ClassBalance.of(train, "target"),
    )
    encoded = TreeEncoder(list(features)).transform(
        imputer.transform(loans).fillna(0.0, list(features))
    )
    weighted = encoded.filter(has_outcome()).withColumns(
        {"label": col("target"), "weight": balance.row_weight("target")}
    )
    estimators = {
        "logit": LogisticRegression(regParam=0.01, weightCol="weight"),
        "tree": decision_tree(depth=4, minInstancesPerNode=30, weightCol="weight"),
        "forest": random_forest(trees=20, depth=5, weightCol="weight"),
    }
    with training_set(weighted, ["loan_id"]) as training_df:
        scored = refitted_scores(
            training_df,
            {name: estimators[name] for name in weights},
            encoded.filter(~has_outcome()),
        )
    predictions = materialize(scored.unpivot("loan_id", list(weights), "voter", "prob"))
    weight = recode("voter", weights) / sum(weights.values())
    hard_votes = weighted_vote(
        predictions.withColumn("hard_vote", indicator(col("prob") > 0.5)),
        "loan_id",
        "hard_vote",
        weight,
    )
    class_probs = predictions.selectExpr(
        "loan_id", "voter", "stack(2, 0, 1 - prob, 1, prob) as (soft_vote, chance)"
    )
    soft_votes = weighted_vote(
        class_probs, "loan_id", "soft_vote", weight * col("chance")
    )
    return hard_votes.drop("support").join(
        soft_votes.withColumnRenamed("support", "confidence"), "loan_id"
    )
