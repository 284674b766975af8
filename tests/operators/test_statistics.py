"""Tests for quantiles, correlations, priors and metrics against NumPy and their mathematical definitions."""

import math

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import col, when

from signalmill.operators import evaluation, inversions
from signalmill.operators.aggregates import (
    estimate_distinct_reach,
    find_frequent_values,
)
from signalmill.operators.calibration import calibrate
from signalmill.operators.correlation import CorrelationMatrix, pairwise_correlations
from signalmill.operators.outliers import flag_outliers
from signalmill.operators.quantiles import column_quantiles
from signalmill.operators.selection import eliminate_collinear
from signalmill.operators.target_stats import BetaPrior
from tests.support import assert_same_rows, kendall_tau


def test_quantile_interpolation_matches_numpy(table, at_scale):
    rng = np.random.default_rng(0)
    continuous = rng.normal(size=501)
    discrete = rng.integers(0, 3, 501).astype(float)
    rows = [(a, b, None, None) for a, b in zip(continuous, discrete)] + [
        (math.nan, math.inf, None, 4.0)
    ]
    probabilities = [0, 0.025, 0.5, 0.333, 1]
    quantiles = column_quantiles(
        table("a double, b double, none double, one double", rows),
        ["a", "b", "none", "one"],
        probabilities,
    )
    assert quantiles["a"] == pytest.approx(np.quantile(continuous, probabilities))
    assert quantiles["b"] == pytest.approx(np.quantile(discrete, probabilities))
    assert (quantiles["none"], quantiles["one"]) == ([None] * 5, [4.0] * 5)


def test_injected_outliers_are_flagged_by_every_rule(table):
    values = [*np.random.default_rng(1).normal(0, 0.5, 997), -3.0, -10.0, 12.0]
    flags = flag_outliers(
        table("feature string, value double", [("x", value) for value in values])
    ).toPandas()
    assert flags[flags.value.abs() >= 3][["by_percentile", "by_mad", "by_iqr"]].all(
        axis=None
    )
    assert flags.by_percentile.sum() == 50 and flags.by_mad.sum() < 10


@pytest.mark.parametrize(("grid", "error"), [(512, 0.003), (None, 1e-12)])
def test_kendall_tau_is_within_tolerance_with_heavy_ties(table, grid, error):
    rng = np.random.default_rng(2)
    base = rng.normal(size=3000)
    a = np.where(base > 2, base, 0.0)
    b = base + rng.normal(size=3000)
    df = table(
        "id int, values array<double>",
        [(n, [x, y, 1.0]) for n, (x, y) in enumerate(zip(a, b))],
    )
    correlations = {
        (row.a, row.b): row
        for row in pairwise_correlations(
            df, "id", "values", "abc", True, grid
        ).collect()
    }
    assert correlations["a", "b"].kendall == pytest.approx(kendall_tau(a, b), abs=error)
    assert correlations["a", "c"][3:] == (None, None, None)


def test_kendall_tau_is_exact_with_recursive_partitioning(table, monkeypatch):
    monkeypatch.setattr(inversions, "SLABS", 4)
    monkeypatch.setattr(inversions, "TASK_POINTS", 150)
    base, noise = np.random.default_rng(4).normal(size=(2, 1500))
    groups = {
        "smooth": (base, noise - base),
        "ties on both sides": (
            np.maximum(base, -0.4).round(2),
            np.minimum(base + noise, 0.3).round(1),
        ),
        None: (base[:20], noise[:20]),
    }
    rows = [(name, x, y) for name, columns in groups.items() for x, y in zip(*columns)]
    rows += [
        ("constant", 1.0, 2.0),
        ("constant", 1.0, 3.0),
        ("smooth", None, 1.0),
        ("smooth", 1.0, math.nan),
    ]
    result_df = inversions.kendall_tau(
        table("name string, a double, b double", rows), ["name"], "a", "b"
    )
    expected = [(name, kendall_tau(*columns)) for name, columns in groups.items()]
    assert_same_rows(result_df, [*expected, ("constant", None)], tolerance=1e-13)


def test_eliminate_collinear_breaks_infinite_and_finite_vif_ties_by_name(table):
    samples = np.random.default_rng(3).normal(size=(200, 4))
    rows = [(x, y, x + y, z, z + 0.1 * noise, 1.0) for x, y, z, noise in samples]
    features_df = table(
        "a double, b double, c double, d double, e double, flat double", rows
    )
    dropped, retained = eliminate_collinear(
        CorrelationMatrix.of(features_df, ["d", "c", "b", "a", "flat"])
    )
    assert (dropped, sorted(retained)) == ({"a": math.inf}, ["b", "c", "d"])
    dropped, retained = eliminate_collinear(
        CorrelationMatrix.of(features_df, ["e", "d"])
    )
    assert (list(dropped), retained) == (["d"], {"e": 1})


def test_beta_prior_fit_recovers_parameters(table):
    rng = np.random.default_rng(4)
    counts = [
        (1000, int(successes))
        for successes in rng.binomial(1000, rng.beta(5, 45, 2000))
    ]
    prior = BetaPrior.fit(table("n bigint, c bigint", counts), "n", "c")
    assert (prior.alpha, prior.beta) == pytest.approx((5, 45), rel=0.1)
    assert BetaPrior.fit(
        table("n bigint, c bigint", [(3, 0), (0, 0)]), "n", "c"
    ) == BetaPrior(1, 1)


def test_auc_matches_spark_ml(table, at_scale):
    rng = np.random.default_rng(5)
    scores = rng.random(600).round(2)
    df = table(
        "score double, label int",
        [(score, int(rng.random() < score)) for score in scores],
    )
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="score", numBins=0
    ).evaluate(df)
    assert evaluation.binary_metrics(df, "score", "label").first().auc == pytest.approx(
        expected
    )


def test_metrics_requiring_both_classes_are_null_for_single_class(table):
    df = table(
        "model string, score double, label int",
        [("good", 0.0, 0), ("bad", 0.0, 1), ("bad", 0.9, 1)],
    )
    for row in evaluation.binary_metrics(df, "score", "label", ["model"]).collect():
        assert (row.auc, row.ks, row.average_precision, row.r2) == (None,) * 4
        assert math.isfinite(row.log_loss) and row.baseline_log_loss == pytest.approx(0)


def test_t_test_requires_both_arms_and_nonzero_variance(table):
    df = table(
        "arm string, flat double, x double",
        [("A", 0.1, 1.0), ("A", 0.1, 3.0), ("B", 0.1, 0.0), ("C", 5.0, 9.0)],
    )
    constant_result, varying_result = evaluation.pooled_t_test(
        df, ["flat", "x"], "arm"
    ).collect()
    assert (constant_result.t, constant_result.p_value) == (None, None)
    assert (varying_result.degrees, varying_result.t) == (
        1,
        pytest.approx(2 / math.sqrt(3)),
    )
    assert evaluation.pooled_t_test(df, ["x"], "arm", ("A", "D")).first()[1:] == (
        2,
        0,
        2.0,
        None,
        0,
        None,
        None,
    )


def test_calibration_clamps_shift_when_target_mean_is_unreachable(table):
    df = table(
        "model string, score double",
        [("high", 0.99), ("low", 0.0), ("near", 0.1), ("near", 0.3)],
    )
    model_means = (
        calibrate(df, "model", "score", 0.1).toPandas().groupby("model").mean()
    )
    assert model_means["shift"][["high", "low"]].tolist() == [-2, 2]
    assert model_means.matched_prob["near"] == pytest.approx(0.1, abs=1e-7)


def test_finds_frequent_values_by_sampling(spark):
    value = (
        when(col("id") % 100 == 0, -1)
        .when(col("id") % 250 == 1, -2)
        .otherwise(col("id"))
    )
    df = spark.range(1_000_000).select(value.alias("x"))
    assert_same_rows(find_frequent_values(df, ["x"], 0.01), [("x", -1, 10_000, 0.01)])


def test_reach_estimate_scales_beyond_sketch_size_and_ignores_duplicates(spark):
    events_df = spark.range(150_000).selectExpr(
        "1 as key", "int(id div 50000) as day", "id % 100000 as member"
    )
    reach = (
        estimate_distinct_reach(events_df, ["key"], "day", "member")
        .orderBy("day")
        .toPandas()
    )
    assert reach.that_day.tolist() == pytest.approx([50_000] * 3, rel=0.05)
    assert reach.so_far.tolist() == pytest.approx([50_000, 100_000, 100_000], rel=0.05)
    reach_with_duplicates = (
        estimate_distinct_reach(
            events_df.union(events_df).repartition(5), ["key"], "day", "member"
        )
        .orderBy("day")
        .toPandas()
    )
    assert reach_with_duplicates[["that_day", "so_far"]].equals(
        reach[["that_day", "so_far"]]
    )
