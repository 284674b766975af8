"""Blend, calibrate and evaluate model scores."""

from signalmill.plans.scores.blends import (
    holdout_linear_blend,
    rank_average_blend,
    score_blend_submission,
    score_calibration,
)
from signalmill.plans.scores.reports import (
    classification_report,
    group_ranking_metrics,
    model_metric_report,
    score_agreement,
    threshold_curves,
)

__all__ = [
    "classification_report",
    "group_ranking_metrics",
    "holdout_linear_blend",
    "model_metric_report",
    "rank_average_blend",
    "score_agreement",
    "score_blend_submission",
    "score_calibration",
    "threshold_curves",
]
