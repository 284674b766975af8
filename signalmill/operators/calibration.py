"""Calibration of each model's scores to a target mean, preserving their order."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor

from signalmill.functions.columns import alias_columns
from signalmill.functions.numeric import logit, sigmoid
from signalmill.operators.blending import clipped
from signalmill.operators.skew import skew_join
from signalmill.sources.storage import materialize

# At this bin width, replacing log-odds with their bin mean changes the mean probability by less than 1e-7.
_HISTOGRAM_BIN_WIDTH = 0.002


def calibrate(
    scores_df: DataFrame, model: str, score: str, target: float, max_shift: float = 2.0
) -> DataFrame:
    """Add three calibrated score columns and the log-odds ``shift`` used for ``matched_prob``.

    ``scaled_prob`` multiplies the score by ``target / mean``. ``shifted_prob`` adds ``logit(target) - logit(mean)``
    to the log-odds, which only approximates the target mean. ``matched_prob`` adds the shift that matches the
    target, or the closest one within ``max_shift``. That shift is found by bisection on a log-odds histogram of at
    most 14,000 bins per model, so the search scans the scores once rather than once per iteration.
    """
    prob = clipped(score)
    histogram = scores_df.groupBy(
        model, floor(logit(prob) / _HISTOGRAM_BIN_WIDTH).alias("cell")
    ).agg(*alias_columns(rows=count("*"), mass=F.sum(prob), log_odds=avg(logit(prob))))

    def solve_shift(pdf: pd.DataFrame) -> pd.DataFrame:
        weights = (pdf["rows"] / pdf["rows"].sum()).to_numpy()
        log_odds = pdf["log_odds"].to_numpy()
        low, high = -max_shift, max_shift
        while high - low > 1e-11:
            mid = (low + high) / 2
            low, high = (
                (mid, high)
                if weights @ (1 / (1 + np.exp(-log_odds - mid))) < target
                else (low, mid)
            )
        return (
            pdf[[model]]
            .head(1)
            .assign(_mean=pdf["mass"].sum() / pdf["rows"].sum(), shift=round(low, 9))
        )

    schema = f"{model} {scores_df.schema[model].dataType.simpleString()}, _mean double, shift double"
    params_df = materialize(histogram.groupBy(model).applyInPandas(solve_shift, schema))
    calibrated_cols = {
        "scaled_prob": prob * target / col("_mean"),
        "shifted_prob": sigmoid(
            logit(prob) + math.log(target / (1 - target)) - logit("_mean")
        ),
        "matched_prob": sigmoid(logit(prob) + col("shift")),
    }
    return (
        skew_join(scores_df, params_df, [model])
        .withColumns(calibrated_cols)
        .drop("_mean")
    )
