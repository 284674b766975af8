"""Tests for models that store their weights in a DataFrame, checked against dense solvers."""

import math
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from signalmill.models import nested_logit
from signalmill.models.nested_logit import fit_nested_logit
from tests.support import collect_rows

EXAMPLES_SCHEMA = (
    "id long, label double, features array<struct<name: string, value: double>>"
)


def make_sparse_matrix(num_rows: int, num_cols: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(num_rows, num_cols)) * (
        rng.random((num_rows, num_cols)) < np.geomspace(0.9, 0.02, num_cols)
    )


def make_example_rows(matrix: np.ndarray, labels: np.ndarray) -> list[tuple]:
    entries = [
        [(f"f{column:02}", row[column]) for column in row.nonzero()[0]]
        for row in matrix
    ]
    return list(zip(range(len(matrix)), labels.astype(float), entries))


@pytest.mark.parametrize(
    ("fields", "factor", "passes"),
    [("abcd", 1, 8), ("abcd", 10**6, 25), ("dbca", 1, 10)],
)
def test_nested_logit_converges_in_few_passes(
    spark, monkeypatch, fields, factor, passes
):
    monkeypatch.setattr(nested_logit, "BLOCK_ROWS", 60)
    rng = np.random.default_rng(0)
    leaves = np.arange(200)
    # One top-level ID covers a third of the leaves; some IDs are null, and some violate the hierarchy.
    ids = pd.DataFrame(
        {
            "a": np.maximum(leaves // 24, 2),
            "b": leaves // 12,
            "c": leaves // 3,
            "d": leaves % 195,
        }
    )
    ids = (
        ids.mask(rng.random(ids.shape) < 0.02, 1)
        .astype("Int64")
        .mask(rng.random(ids.shape) < 0.03)
    )
    trials = rng.integers(1, 60, 200)
    positives = rng.binomial(trials, np.where(leaves % 24 < 12, 0.02, 0.4))
    groups = pd.concat(
        [
            ids.assign(label=1, count=positives),
            ids.assign(label=0, count=trials - positives),
        ]
    )
    counts_df = spark.createDataFrame(pa.table(groups.reset_index(drop=True)))
    model = fit_nested_logit(
        counts_df.withColumn("count", col("count") * factor), list(fields)
    )

    design_matrix = pd.get_dummies(ids.astype("category"), prefix_sep="=").astype(float)
    weights = pd.Series(
        {name: weight for name, (weight,) in collect_rows(model.weights)}
    )
    assert (
        sorted(weights.index) == sorted(design_matrix.columns)
        and len(model.losses) < passes
    )
    probabilities = 1 / (1 + np.exp(-design_matrix @ weights - model.intercept))
    # The objective is strongly convex, so a near-zero gradient confirms the global optimum.
    residuals = factor * (trials * probabilities - positives)
    assert (
        abs(residuals.sum()) < 1e-5
        and (design_matrix.T @ residuals + weights).abs().max() < 1e-5
    )
