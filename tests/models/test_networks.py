"""Tests for early stopping of feed-forward classifiers."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from signalmill.models import networks, packed_networks
from signalmill.models.networks import fit_network, refit_network
from tests.support import log_loss


@pytest.fixture
def examples(table):
    """Return twelve rows alternating between two points, with the labels flipped in the last two rows."""
    df = table(
        "id int, point array<double>, label int",
        [(n, [n % 2 - 0.5], (n + (n > 9)) % 2) for n in range(12)],
    )
    return df.withColumn("features", array_to_vector("point")).coalesce(1)


def test_early_stopping_keeps_model_with_lowest_validation_loss(examples):
    network, curve = fit_network(
        examples, [1, 3, 2], col("id") > 9, max_steps=100, steps_per_check=2
    )
    (_, first_loss), (steps, second_loss) = curve
    scored = network.transform(examples.where("id > 9")).toPandas()
    probabilities = scored.probability.map(lambda class_probs: class_probs[1])
    assert steps == 4 and second_loss > first_loss == pytest.approx(
        log_loss(scored.label, probabilities)
    )


@pytest.mark.parametrize("held_back", [False, True])
def test_trains_on_all_rows_without_validation_split(examples, held_back):
    network, curve = fit_network(examples, [1, 3, 2], lit(held_back), max_steps=10)
    assert (
        not curve
        and network.transform(examples).where("prediction = label").count() == 10
    )


def test_refit_includes_validation_rows(examples):
    network = refit_network(examples, [1, 3, 2], [(10, 0.9), (30, 0.5), (40, 0.6)])
    probabilities = (
        network.transform(examples.where("id < 2"))
        .toPandas()
        .probability.map(lambda class_probs: class_probs[1])
    )
    assert probabilities.tolist() == pytest.approx([1 / 6, 5 / 6], abs=0.01)


def test_packed_training_matches_spark_ml(table, monkeypatch):
    points = np.random.default_rng(0).normal(size=(700, 3))
    labels = (points[:, 0] * points[:, 1] > 0) * 1 + (points[:, 2] > 1)
    df = table(
        "id int, point array<double>, label int",
        zip(range(700), points.tolist(), labels.tolist()),
    )
    df = df.withColumn("features", array_to_vector("point")).coalesce(2)
    fit_kwargs = {
        "layers": [3, 5, 3],
        "held_back": col("id") % 9 == 0,
        "max_steps": 14,
        "steps_per_check": 12,
    }
    expected, expected_curve = fit_network(df, **fit_kwargs)
    packed_dfs = []
    monkeypatch.setattr(networks, "MIN_PACKED_ROWS", 1)
    monkeypatch.setattr(
        networks,
        "packed",
        lambda *args: packed_dfs.append(packed_networks.packed(*args))
        or packed_dfs[-1],
    )
    network, curve = fit_network(df, **fit_kwargs)
    assert np.allclose(
        network.weights.toArray(), expected.weights.toArray(), rtol=0, atol=1e-4
    )
    assert len(curve) == 2 and np.allclose(curve, expected_curve, rtol=1e-5, atol=0)
    (blocks_df,) = packed_dfs
    assert blocks_df.agg(F.sum(length("inputs"))).first()[0] == 622 * 3 * 4
