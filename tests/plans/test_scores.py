"""Tests for score jobs with no SQL equivalent."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from signalmill.plans import scores
from tests.support import (
    assert_same_rows,
    kendall_tau,
    query,
    read_csv_export,
    read_report,
)


@pytest.fixture
def usable(rough) -> pd.DataFrame:
    return query(
        rough, "SELECT DISTINCT * FROM model_scores WHERE prob BETWEEN 0 AND 1"
    )


def test_blends_score_files_and_reports_invalid_and_missing_scores(spark, tmp_path):
    csv_by_model = {
        "a": "2,0.5\n1,0.2\n1,0.2\n3,-1",
        "b": "1,0.6\n2,",
        "unknown": "1,1.0",
    }
    for model, lines in csv_by_model.items():
        (tmp_path / "in" / model).mkdir(parents=True)
        (tmp_path / "in" / model / "scores.csv").write_text(
            "instance_id,prob\n" + lines
        )
    scores.score_blend_submission(
        spark, str(tmp_path / "in"), str(tmp_path), weights={"a": 3.0, "b": 1.0}
    )
    assert read_csv_export(tmp_path / "submission").to_numpy() == pytest.approx(
        np.array([[1, 0.3], [2, 0.5]])
    )
    assert read_report(tmp_path, "inputs") == [
        {"unusable_scores": 2, "incomplete_instances": 2}
    ]


def test_linear_blend_matches_least_squares_on_fit_split(spark, rough, usable):
    wide = (
        usable.pivot(index="instance_id", columns="model_name", values="prob")
        .dropna()
        .assign(one=1.0)
    )
    labels = usable.groupby("instance_id").label.max().astype(float)[wide.index]
    split = np.where(
        labels.isna(), "unlabelled", np.where(wide.index % 10 < 3, "fit", "check")
    )
    weights = np.linalg.lstsq(wide[split == "fit"], labels[split == "fit"])[0]
    assert_same_rows(
        scores.holdout_linear_blend(spark, rough),
        zip(wide.index, split, wide @ weights),
    )


def test_score_agreement_matches_pairwise_correlations(spark, rough, usable):
    wide = usable.pivot(index="instance_id", columns="model_name", values="prob")
    expected = []
    for a, b in combinations(sorted(wide), 2):
        paired = wide[[a, b]].dropna()
        expected.append(
            (
                a,
                b,
                len(paired),
                paired.corr()[a][b],
                paired.rank().corr()[a][b],
                kendall_tau(*paired.to_numpy().T),
            )
        )
    assert_same_rows(scores.score_agreement(spark, rough), expected)


def test_calibration_matches_target_mean_and_preserves_ranking(spark, rough, usable):
    calibrated = usable.merge(
        scores.score_calibration(spark, rough, target=0.1).toPandas(),
        how="left",
        validate="1:1",
    )
    for _, group in calibrated.sort_values("prob").groupby("model_name"):
        clipped = group.prob.clip(1e-6, 1 - 1e-6)
        odds = clipped / (1 - clipped)
        assert group.scaled_prob.mean() == pytest.approx(0.1)
        assert np.allclose(
            group.shifted_prob,
            1 - 1 / (1 + odds * (0.1 / 0.9) * (1 / clipped.mean() - 1)),
        )
        assert np.allclose(
            group.matched_prob, 1 - 1 / (1 + odds * np.exp(group["shift"]))
        )
        assert (
            group.matched_prob.mean() == pytest.approx(0.1, abs=1e-6)
            and group.matched_prob.is_monotonic_increasing
        )
