"""Churn model selection by grid search across several model families."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, pmod

from signalmill.functions.columns import alias_columns
from signalmill.functions.numeric import indicator
from signalmill.models.ensembles import search_settings
from signalmill.models.forests import fit_predict_forests
from signalmill.models.logit import penalised_logistic
from signalmill.models.training import Predictor, training_set
from signalmill.operators.evaluation import class_report, confusion_matrix
from signalmill.operators.neighbours import NeighbourIndex
from signalmill.operators.skew import skew_join
from signalmill.plans.targeting.audience import PERIOD_DAYS, build_churn_examples
from signalmill.plans.targeting.inputs import CUTOFF
from signalmill.runtime import map_concurrently, create_local_dataframe
from signalmill.sources.storage import materialize
from signalmill.sources.workspace import Workspace

TEST_FOLD, SEARCH_FOLDS = 0, (1, 2, 3)
_RESULT_SCHEMA = """family string, setting string, user_id bigint, fold int, active int, prob double,
    accuracy double, best boolean"""


@dataclass(frozen=True)
class _FoldSplit:
    """The training set, its row count and the held-out set for one fold."""

    training: DataFrame
    count: int
    tested: DataFrame


def _name(params: tuple) -> str:
    return " ".join(
        f"{value:g}" if isinstance(value, float) else str(value).lower()
        for value in params
    )


def _score_logistic_models(
    split: _FoldSplit, settings: Sequence[tuple]
) -> list[DataFrame]:
    with training_set(split.training, ["user_id"], count=split.count) as train_df:

        def fit_and_score(params: tuple) -> DataFrame:
            scored_df = Predictor.fit(
                penalised_logistic(*params, split.count), train_df
            ).score(split.tested, "prob")
            return materialize(scored_df.select("user_id", "prob"))

        return map_concurrently(train_df.sparkSession, fit_and_score, settings)


def _score_random_forests(
    split: _FoldSplit, settings: Sequence[tuple]
) -> list[DataFrame]:
    scores_df = fit_predict_forests(split.training, split.tested, "user_id", settings)
    return [
        scores_df.select("user_id", col("probs")[i].alias("prob"))
        for i in range(len(settings))
    ]


def _score_knn_models(split: _FoldSplit, settings: Sequence[tuple]) -> list[DataFrame]:
    """Score each k-NN setting, reusing a single neighbour search with the largest k."""
    point_cols = alias_columns(id="user_id", vector=vector_to_array("features"))
    dim = len(split.training.first().features)
    max_k = max(k for (k,) in settings)
    knn_df = materialize(
        NeighbourIndex(split.training.select(*point_cols), dim, max_k).exact(
            split.tested.select(*point_cols)
        )
    )
    votes_df = skew_join(
        knn_df,
        split.training.select(*alias_columns(neighbour_id="user_id"), "label"),
        ["neighbour_id"],
    )
    grouped_votes = (
        votes_df.filter(col("rank") <= k).groupBy(*alias_columns(user_id="id"))
        for (k,) in settings
    )
    return [grouped.agg(avg("label").alias("prob")) for grouped in grouped_votes]


_SCORERS_BY_FAMILY = {
    "logit": _score_logistic_models,
    "neighbours": _score_knn_models,
    "forest": _score_random_forests,
}


def _cross_validate(
    workspace: Workspace,
    examples_df: DataFrame,
    folds: Sequence[int],
    grids: dict[str, list],
) -> DataFrame:
    """Score each fold with every hyperparameter setting, training on the remaining search folds."""

    def load_or_score_fold(task: tuple[str, int]) -> DataFrame:
        family, fold = task

        def build_scores() -> DataFrame:
            train_df = examples_df.filter(~col("fold").isin(fold, TEST_FOLD))
            holdout_df = examples_df.filter(col("fold") == fold)
            scored_dfs = _SCORERS_BY_FAMILY[family](
                _FoldSplit(train_df, train_df.count(), holdout_df), grids[family]
            )
            tagged_dfs = [
                df.withColumn("setting", lit(_name(params)))
                for params, df in zip(grids[family], scored_dfs)
            ]
            joined_df = (
                reduce(DataFrame.union, tagged_dfs)
                .join(holdout_df, "user_id")
                .withColumn("family", lit(family))
            )
            return joined_df.select(
                "family",
                "setting",
                "user_id",
                "fold",
                *alias_columns(active="label"),
                "prob",
            )

        return workspace.table(f"scores/{family}_{fold}", build_scores)

    tasks = [(family, fold) for family in grids for fold in folds]
    scores_df = reduce(
        DataFrame.union, map_concurrently(workspace.spark, load_or_score_fold, tasks)
    )
    return scores_df.withColumn("predicted", indicator(col("prob") > 0.5))


def churn_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    logit: Sequence[Sequence] = (("l1", "l2"), (0.001, 0.01, 0.1, 1)),
    neighbours: Sequence[int] = (3, 5, 7),
    forest: Sequence[Sequence] = (("entropy", "gini"), (50, 300), (5, 10, None)),
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Grid-search three model families that predict which users stay active, and test the best model of each.

    ``logit`` lists penalties and inverse regularisation strengths, ``neighbours`` the values of k, and ``forest``
    impurities, tree counts and maximum depths. An empty list skips that family. Each setting's ``accuracy`` comes from
    3-fold cross-validation on three quarters of the users. The ``best`` setting of each family is then refitted on all
    three folds and scores the test set, fold 0. Scores are saved per family and fold, so an interrupted search resumes.
    """
    search_space = {"logit": logit, "neighbours": [neighbours], "forest": forest}
    workspace = Workspace.open(
        spark, "churn_grid_search", output_dir, cutoff=cutoff, **search_space
    )
    grids = {
        family: list(dict.fromkeys(search_settings(axes)))
        for family, axes in search_space.items()
        if axes and all(axes)
    }
    examples_df = workspace.table(
        "examples", lambda: build_churn_examples(spark, data_dir, cutoff, PERIOD_DAYS)
    )
    examples_df = examples_df.withColumn(
        "fold", pmod("user_id", lit(len(SEARCH_FOLDS) + 1)).cast("int")
    )
    fold_label_count = (
        examples_df.filter(col("fold") != TEST_FOLD)
        .select("fold", "label")
        .distinct()
        .count()
    )
    if not grids or fold_label_count < 2 * len(SEARCH_FOLDS):
        return create_local_dataframe(spark, [], _RESULT_SCHEMA)

    cv_scores_df = _cross_validate(workspace, examples_df, SEARCH_FOLDS, grids)
    trial_keys = ["family", "setting"]
    cv_metrics = (
        cv_scores_df.groupBy(trial_keys)
        .agg(avg(indicator(col("predicted") == col("active"))))
        .collect()
    )
    accuracy_by_trial = {
        (family, setting): accuracy for family, setting, accuracy in cv_metrics
    }
    best_params = {
        family: min(
            grid,
            key=lambda params: (
                -accuracy_by_trial[family, _name(params)],
                _name(params),
            ),
        )
        for family, grid in grids.items()
    }
    summary_rows = [
        (family, setting, accuracy, setting == _name(best_params[family]))
        for family, setting, accuracy in cv_metrics
    ]
    summary_df = create_local_dataframe(
        spark,
        summary_rows,
        "family string, setting string, accuracy double, best boolean",
    )
    test_scores_df = _cross_validate(
        workspace,
        examples_df,
        [TEST_FOLD],
        {family: [params] for family, params in best_params.items()},
    )
    reports = {
        "best_settings": summary_df.filter("best").drop("best"),
        "confusion": confusion_matrix(
            test_scores_df, "active", "predicted", trial_keys
        ),
        "held_out": class_report(
            test_scores_df, "active", "predicted", [1], trial_keys
        ),
    }
    map_concurrently(spark, lambda name: workspace.report(name, reports[name]), reports)
    return (
        cv_scores_df.union(test_scores_df)
        .drop("predicted")
        .join(summary_df, trial_keys)
    )
