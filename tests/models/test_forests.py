"""Tests for random forests whose subtrees are grown in Spark tasks."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector

from signalmill.models import forests
from signalmill.models.forests import fit_predict_forests
from signalmill.plans import targeting
from tests.support import auc, collect_rows


def reference_tree_probabilities(
    train_bins, weighted_labels, seed, impurity, test_bins
):
    """Grow a tree recursively, trying every threshold, and return the positive rate of each test row's leaf."""

    def count_classes(mask):
        return np.bincount(weighted_labels[mask] & 1, weighted_labels[mask] >> 1, 2)

    (features,), (seeds,) = forests._sample_features_and_seeds(
        np.array([seed], "u8"), train_bins.shape[1]
    )
    splits = [
        (feature, threshold)
        for feature in features
        for threshold in np.unique(train_bins[:, feature])
    ]
    costs = [
        impurity(*count_classes(train_bins[:, f] <= threshold))
        + impurity(*count_classes(train_bins[:, f] > threshold))
        for f, threshold in splits
    ]
    node_counts, (feature, threshold) = (
        count_classes(weighted_labels > 0),
        splits[np.argmin(costs)],
    )
    probs = np.full(len(test_bins), node_counts[1] / node_counts.sum())
    if min(costs) < impurity(*node_counts) - 1e-9:
        for side, child_seed in enumerate(seeds):
            train_mask, test_mask = (
                (bins[:, feature] > threshold) == side
                for bins in (train_bins, test_bins)
            )
            probs[test_mask] = reference_tree_probabilities(
                train_bins[train_mask],
                weighted_labels[train_mask],
                child_seed,
                impurity,
                test_bins[test_mask],
            )
    return probs


@pytest.mark.parametrize(
    ("name", "of_one_and_three"), [("gini", 1.5), ("entropy", np.log(256 / 27))]
)
def test_subtree_matches_recursive_reference(name, of_one_and_three):
    rng = np.random.default_rng(0)
    impurity = forests.IMPURITIES[name]
    train_bins, test_bins = rng.integers(0, forests.NUM_BINS, (2, 300, 5), np.uint8)
    weighted_labels = (
        2 * rng.integers(1, 4, 300) + (train_bins[:, 0] + rng.normal(0, 9, 300) > 15)
    ).astype(np.uint8)
    levels = forests._grow(train_bins, weighted_labels, 3, impurity, np.inf)
    (probs,) = forests._predict_at_depths([0.5], levels, test_bins, [np.inf])
    assert impurity(1.0, 3.0) == pytest.approx(of_one_and_three) and len(levels) > 8
    assert (
        probs.tolist()
        == reference_tree_probabilities(
            train_bins, weighted_labels, 3, impurity, test_bins
        ).tolist()
    )


def test_predictions_are_independent_of_other_forests_and_work_distribution(
    table, monkeypatch
):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(900, 4)).round(1)
    labels = (points[:, 0] + points[:, 1] ** 2 + rng.normal(0, 0.5, 900) > 1).astype(
        int
    )
    df = table(
        "id long, point array<double>, label int",
        zip(range(900), points.tolist(), labels.tolist()),
    )
    df = df.withColumn("features", array_to_vector("point"))

    def fit_and_score(df, settings):
        predictions_df = fit_predict_forests(
            df.where("id < 600"), df.where("id >= 600"), "id", settings
        )
        return np.array([probs for _, probs in sorted(collect_rows(predictions_df))]).T

    settings = [("gini", 4, 1), ("gini", 9, 5), ("gini", 20, None)]
    baseline_probs = fit_and_score(df, [*settings, ("entropy", 30, None)])
    assert min(auc(labels[600:], probs) for probs in baseline_probs[1:]) > 0.9
    assert (fit_and_score(df.repartition(3), settings[1:2]) == baseline_probs[1]).all()
    original_grow = forests._grow

    def grow_with_size_check(train_bins, *args):
        assert len(train_bins) <= 300
        return original_grow(train_bins, *args)

    monkeypatch.setattr(forests, "BRANCH_ROWS", 300)
    monkeypatch.setattr(forests, "_grow", grow_with_size_check)
    assert (fit_and_score(df, settings) == baseline_probs[:3]).all()


def test_churn_grid_search_does_not_collect_forests_to_driver(spark, data, monkeypatch):
    monkeypatch.setattr(
        RandomForestClassifier,
        "fit",
        lambda *_: pytest.fail("a whole forest was gathered"),
    )
    grids = {"logit": [], "neighbours": [], "forest": (["entropy"], [300], [5, None])}
    result = targeting.churn_grid_search(spark, data, **grids).toPandas()
    assert (
        set(result.setting) == {"entropy 300 5", "entropy 300 none"}
        and result.prob.between(0, 1).all()
    )
    assert auc(result.active[result.fold == 0], result.prob[result.fold == 0]) > 0.7
