"""Tests for tree boosting on packed blocks with weights from merged rows, compared against Spark ML on raw rows."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from signalmill.models import boosting
from signalmill.models.training import training_set
from signalmill.models.trees import (
    MISSING_SENTINEL,
    TreeEncoder,
    TreeModel,
    boosted_trees,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def training(spark):
    """Yield a training set larger than the sample used to find split thresholds.

    It includes an unused category, missing values, zeros and a constant feature.
    """
    numeric_expr = f"if(id % 17 = 0, {MISSING_SENTINEL}, randn(3))"
    df = spark.range(0, 14_000, 1, 1).selectExpr(
        "id", "id % 7 as a", "int(rand(1) * 30) as b", f"{numeric_expr} as x"
    )
    label_expr = "a % 3 + b % 2 * greatest(x, -1) + int(id % 5 > 2) + randn(4) > 2.5"
    feature_metadata = {
        "attrs": {"nominal": [{"idx": 0, "num_vals": 8}, {"idx": 1, "num_vals": 30}]},
        "num_attrs": 5,
    }
    df = df.selectExpr(
        "id",
        f"int({label_expr}) as label",
        "id % 11 = 0 as checked",
        "array(a, b, x, id % 5, 1) as x",
    )
    df = df.select(
        "id",
        "label",
        "checked",
        array_to_vector("x").alias("features", metadata={"ml_attr": feature_metadata}),
    )
    with training_set(df, ["id"], 7000) as cached:
        yield cached


def test_packs_raw_rows_without_caching_feature_vectors(spark, monkeypatch):
    """Cover missing values, duplicate rows, null keys, and more rows than are sampled for split thresholds."""
    numeric_expr = "case id % 19 when 0 then null when 1 then double('nan') when 2 then 1e300 else randn(3) end"
    df = spark.range(0, 26_000, 1, 3).selectExpr(
        "id", "nullif(id % 70, 5) as shop", f"{numeric_expr} as x"
    )
    label_expr = (
        "int(ifnull(shop, 1) % 3 + if(abs(x) < 9, x, 1) + randn(4) > 2) as label"
    )
    df = df.selectExpr(
        "nullif(id, 3) as id", "shop", "x", label_expr, "id % 11 = 0 as checked"
    ).localCheckpoint()
    df = df.union(df.filter("id % 50 = 0 or id is null"))
    encoder = TreeEncoder.fit(df, ["shop"], ["x"])
    booster = boosted_trees(
        3, 3, 0.5, min_leaf=100, validationIndicatorCol="checked", validationTol=1e-4
    )
    expected = TreeModel.fit(df, ["id"], encoder, booster)
    monkeypatch.setattr(boosting, "MIN_ROWS", 1)
    monkeypatch.setattr(
        "signalmill.models.trees.training_set",
        lambda *_, **__: pytest.fail("vectors were cached"),
    )
    actual = TreeModel.fit(df, ["id"], encoder, booster)
    assert (
        actual.predictor.model.getNumTrees == expected.predictor.model.getNumTrees == 3
    )
    assert_same_rows(
        *(model.score(df, "prob").select("id", "prob") for model in (actual, expected))
    )
    assert actual.importances() == pytest.approx(expected.importances())
