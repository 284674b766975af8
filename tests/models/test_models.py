"""Tests for model components on synthetic signals and degenerate training sets."""

import math
import re

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from signalmill.models.multiclass import MulticlassTrees
from signalmill.models.nested_logit import fit_nested_logit
from signalmill.models.stages import FunctionEstimator
from signalmill.models.training import Predictor
from signalmill.models.trees import (
    TreeEncoder,
    TreeModel,
    boosted_trees,
    decision_tree,
    random_forest,
)
from signalmill.operators.cleaning import Imputer
from signalmill.operators.encoding import count_indices, with_sparse_vectors
from tests.support import assert_same_rows, auc, fit_logit, collect_rows


@pytest.fixture
def planted(spark):
    """Return synthetic rows labelled positive for a non-contiguous set of shop IDs or a null amount."""
    return spark.range(2000).selectExpr(
        "id",
        "id % 10 as shop",
        "if(id % 7 = 0, null, double(id % 13)) as amount",
        "int(id % 10 in (1, 4, 8) or id % 7 = 0) as label",
    )


def test_tree_model_is_deterministic_persistable_and_handles_edge_cases(
    planted, table, tmp_path
):
    encoder = TreeEncoder.fit(planted, ["shop"], ["amount"])
    model, repartitioned_model = (
        TreeModel.fit(df, ["id"], encoder, random_forest(5, 3))
        for df in (planted, planted.repartition(5))
    )
    repartitioned_model.save(str(tmp_path / "model"))
    scores_df = model.score(planted, "prob")
    assert_same_rows(
        scores_df, TreeModel.load(str(tmp_path / "model")).score(planted, "prob")
    )
    assert auc(*zip(*collect_rows(scores_df.select("label", "prob")))) > 0.99
    edge_case_df = table(
        "shop bigint, amount double", [(None, math.nan), (99, math.inf)]
    )
    assert all(
        0 <= row.prob <= 1 for row in model.score(edge_case_df, "prob").collect()
    )


def test_tree_model_learns_signal_in_200th_most_frequent_category(spark):
    df = spark.range(300).selectExpr(
        "id as shop", "explode(sequence(id, 330)) as n", "int(id = 199) as label"
    )
    encoder = TreeEncoder.fit(df, ["shop"], [])
    assert encoder.transform(df).select("features").distinct().count() == 300
    model = TreeModel.fit(df, ["shop", "n"], encoder, decision_tree(depth=2))
    assert model.score(df, "prob").where("prob != label").isEmpty()
    assert model.importances() == {"shop": pytest.approx(1)}


def test_multiclass_trees_rank_all_classes_with_more_categories_than_rows(
    table, tmp_path
):
    df = table(
        "id int, shop int, kind string", [(n, n, "abc"[n // 4]) for n in range(12)]
    )
    booster = boosted_trees(3, 2, 0.5, min_leaf=1)
    MulticlassTrees.fit(
        df, ["id"], "kind", "abcyz", TreeEncoder.fit(df, ["shop"], []), booster
    ).save(str(tmp_path))
    ranked = (
        MulticlassTrees.load(str(tmp_path))
        .ranked(df, ["id", "kind"], "guess")
        .toPandas()
    )
    assert (
        np.allclose(ranked.groupby("id").prob.sum(), 1)
        and ranked.query("rank == 1").eval("guess == kind").all()
    )
    unseen_classes = ranked.query("rank > 3")[["rank", "guess", "prob"]]
    assert set(unseen_classes.itertuples(index=False)) == {(4, "y", 0), (5, "z", 0)}


def test_transformations_work_as_pipeline_stages(planted, tmp_path):
    stages = [
        FunctionEstimator(lambda df: Imputer.fit(df, mean=["amount"])),
        FunctionEstimator(lambda df: TreeEncoder.fit(df, ["shop"], ["amount"])),
        random_forest(3, 3),
    ]
    pipeline_model = Pipeline(stages=stages).fit(planted)
    pipeline_model.save(str(tmp_path / "model"))
    scores_df = pipeline_model.transform(planted).select("id", "amount", "prediction")
    assert scores_df.where("amount is null").isEmpty()
    assert_same_rows(
        scores_df,
        PipelineModel.load(str(tmp_path / "model"))
        .transform(planted)
        .select(scores_df.columns),
    )


def test_single_class_or_empty_training_set_yields_constant_predictor(
    planted, tmp_path
):
    df = TreeEncoder(["amount"]).transform(planted)
    Predictor.fit(boosted_trees(2, 2, 0.5), df.where("label = 1")).save(
        str(tmp_path / "model")
    )
    assert Predictor.load(str(tmp_path / "model")).score(df, "prob").first().prob == 1
    assert Predictor.fit(boosted_trees(2, 2, 0.5), df.limit(0)) == Predictor(None, 0.5)


def test_nested_logit_on_grouped_counts_converges_to_optimum(table):
    groups = [
        ([0, 3], 1, 4),
        ([0, 3], 0, 90),
        ([1, 3], 0, 2),
        ([2], 1, 7),
        ([2], 0, 5),
        ([], 0, 1),
    ]
    indicator_rows = [
        (*[index in indices or None for index in range(4)], label, count)
        for indices, label, count in groups
    ]
    counts_df = table(
        "a boolean, b boolean, c boolean, d boolean, label int, count bigint",
        indicator_rows,
    )
    model = fit_nested_logit(counts_df, list("abcd"))
    weights = [weight for _, (weight,) in sorted(collect_rows(model.weights))]
    expanded_rows = [
        ([index in indices for index in range(4)], label)
        for indices, label, count in groups
        for _ in range(count)
    ]
    expected, _ = fit_logit(*map(np.array, zip(*expanded_rows)), ridge=1)
    assert [*weights, model.intercept] == pytest.approx(expected, abs=1e-8)
