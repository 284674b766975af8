"""Tests for credit jobs with no SQL equivalent, using pandas/NumPy reference implementations or holdout metrics."""

import math

import numpy as np
import pandas as pd
import pytest

from signalmill.plans import credit
from signalmill.plans.credit.default_models import TRIALS
from signalmill.plans.credit.inputs import (
    BUREAU_FEATURES,
    NUMERIC_FEATURES,
    SIMILARITY_FEATURES,
)
from signalmill.plans.credit.scorecard import score_new_loans
from tests.support import (
    assert_same_rows,
    auc,
    fit_logit,
    query,
    read_lines,
    read_report,
    create_data_variant,
)


def read_loans(data_dir: str) -> pd.DataFrame:
    loans = query(data_dir, "FROM loans").set_index("loan_id", drop=False)
    numeric_cols = loans.select_dtypes("number").columns.drop("loan_id")
    loans[numeric_cols] = (
        loans[numeric_cols].astype(float).replace([np.inf, -np.inf], np.nan)
    )
    return loans


def training(data_dir: str) -> pd.DataFrame:
    return read_loans(data_dir).query("target in [0, 1]")


def filter_regular_values(loans: pd.DataFrame, feature: str) -> pd.DataFrame:
    return loans[loans[feature].notna() & (loans[feature] != -1)]


def assign_quantile_bins(
    values: pd.Series, quantile_indices, num_quantiles: int
) -> np.ndarray:
    valid = np.sort(values[values.notna() & (values != -1)])
    return np.searchsorted(
        np.unique(
            [
                valid[(len(valid) - 1) * i // num_quantiles]
                for i in quantile_indices
                if len(valid)
            ]
        ),
        values,
    )


def test_column_summary_matches_pandas(spark, rough):
    loans = read_loans(rough)
    summary = credit.column_summary(spark, rough).toPandas().set_index("column_name")
    for name, row in summary.iterrows():
        counts = loans[name].value_counts()
        assert (row.present, row.distinct_values, row.top_count) == (
            counts.sum(),
            len(counts),
            max(counts, default=0),
        )
        if loans[name].dtype == float:
            assert row["mean":"maximum"].tolist() == pytest.approx(
                loans[name].describe().tolist()[1:], nan_ok=True
            )
        assert row.top_value == (
            min(counts[counts == counts.max()].index)
            if loans[name].dtype == object
            else None
        )
    expected_roles = {
        "loan_id": "id",
        "listing_date": "time",
        "is_verified": "categorical",
        "weblog_5": "empty",
        "social_1": "numerical",
    }
    assert summary.role[list(expected_roles)].to_dict() == expected_roles
    assert (
        summary.keep["social_1"]
        and not summary.keep[["listing_date", "weblog_4", "weblog_5"]].any()
    )


def test_auto_feature_matrix_assigns_feature_indices_per_column(spark, rough, tmp_path):
    loans, train, expected, offset = read_loans(rough), training(rough), [], 0
    for name in [
        name for name in loans.columns[3:] if train[name].isna().mean() <= 0.6
    ]:
        if name in BUREAU_FEATURES or (
            loans[name].dtype == float and train[name].nunique() >= 10
        ):
            imputed = loans[name].fillna(train[name].median())
            expected += [
                (loan_id, offset + 1, name, value)
                for loan_id, value in imputed[imputed != 0].items()
            ]
            offset += 1
            continue
        levels = [None] * int(train[name].isna().any()) + sorted(
            train[name].dropna().unique()
        )
        level_by_loan = {
            loan_id: None if pd.isna(level) else level
            for loan_id, level in loans[name].items()
        }
        expected += [
            (loan_id, offset + 1 + levels.index(level), name, 1.0)
            for loan_id, level in level_by_loan.items()
            if level in levels
        ]
        offset += len(levels)
    assert_same_rows(credit.auto_feature_matrix(spark, rough, str(tmp_path)), expected)
    assert len(read_lines(tmp_path / "train")) == len(train)


def test_imputes_missing_values_with_capped_mean_or_random_sample(spark, rough):
    loans = read_loans(rough)
    result = credit.capped_and_random_fill(spark, rough).toPandas()
    for feature, imputed in result.set_index("loan_id").sort_index().groupby("feature"):
        values = loans[feature].sort_index()
        capped = values.clip(upper=values.mean() + 3 * values.std())
        assert np.allclose(imputed.capped, capped.fillna(capped.mean()), equal_nan=True)
        assert (imputed.was_missing == values.isna()).all() and (
            imputed.drawn == values
        )[values.notna()].all()
        assert (
            imputed.drawn.isin(values.dropna()).all()
            if values.count()
            else imputed.drawn.isna().all()
        )


@pytest.mark.parametrize("tables", ["rough", "data"])
def test_chimerge_bins_match_reference_implementation(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for feature in BUREAU_FEATURES:
        loans = filter_regular_values(training(data_dir), feature)
        if not loans.target.sum():
            continue
        edges = np.unique(loans[feature])
        edges = (
            edges[[*[n * len(edges) // 100 for n in range(1, 100)], -1]]
            if len(edges) > 100
            else edges
        )
        bins = loans.groupby(edges[np.searchsorted(edges, loans[feature])]).target.agg(
            ["size", "sum"]
        )
        bins["score"] = (bins["size"] * loans.target.mean() - bins["sum"]) ** 2 / (
            bins["size"] * loans.target.mean()
        )
        while len(bins) > 5 or {-1, 1} <= set(
            np.sign(np.diff(bins["sum"] / bins["size"]))
        ):
            min_idx = int(np.argmax(bins.score <= bins.score.min() + 1e-9))
            left_score, _, right_score = np.pad(bins.score, 1, constant_values=np.inf)[
                min_idx : min_idx + 3
            ]
            merge_idx = min_idx - 1 if left_score <= right_score + 1e-9 else min_idx
            bins = (
                bins.rename({bins.index[merge_idx]: bins.index[merge_idx + 1]})
                .groupby(level=0)
                .sum()
            )
        expected += [
            (feature, n, edge, int(size), int(bads))
            for n, (edge, size, bads, _) in enumerate(bins.itertuples())
        ]
    assert_same_rows(credit.chimerge_bins(spark, data_dir), expected)


def test_tree_bins_are_contiguous_and_cover_each_feature(spark, data):
    train = training(data)
    result = credit.tree_bins(spark, data).toPandas().sort_values("bin")
    for feature, bins in result.groupby("feature"):
        loans = filter_regular_values(train, feature)
        counts = loans.groupby(
            np.searchsorted(bins.upper_edge[:-1], loans[feature])
        ).target.agg(["size", "sum"])
        assert counts.to_numpy().tolist() == bins[["loans", "bads"]].to_numpy().tolist()
        assert bins.lower_edge.tolist()[1:] == bins.upper_edge.tolist()[:-1]
        assert len(bins) <= 2 ** bins.depth.iloc[0] and bins.loans.min() >= 16
    bad_rates = result.query("feature == 'third_party_1'").eval("bads / loans")
    assert bad_rates.iloc[0] > bad_rates.iloc[-1]


@pytest.mark.parametrize("tables", ["rough", "data"])
def test_selects_features_by_information_value_and_correlation(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    loans = training(data_dir)
    woe_encoded = {}
    ivs = {}
    for name in NUMERIC_FEATURES:
        quantile_bins = assign_quantile_bins(
            loans[name], [5, 10, 20, 30, 50, 70, 80, 90, 95], 100
        )
        bins = pd.Series(
            np.select([loans[name].isna(), loans[name] == -1], [-2, -1], quantile_bins),
            loans.index,
        )
        counts = pd.crosstab(bins, loans.target)
        smoothed_shares = counts.clip(lower=0.5) / counts.sum()
        shares = counts / counts.sum()
        woe = np.log(smoothed_shares[0] / smoothed_shares[1])
        woe_encoded[name], ivs[name] = bins.map(woe), float(
            ((shares[0] - shares[1]) * woe).sum()
        )
    expected, selected = [
        (name, iv, "weak", None) for name, iv in ivs.items() if iv <= 0.02
    ], []
    for name in sorted(
        (name for name in ivs if ivs[name] > 0.02), key=lambda name: -ivs[name]
    ):
        correlated_with = next(
            (
                other
                for other in selected
                if abs(woe_encoded[name].corr(woe_encoded[other])) >= 0.6
            ),
            None,
        )
        selected += [] if correlated_with else [name]
        expected.append(
            (
                name,
                ivs[name],
                "correlated" if correlated_with else "kept",
                correlated_with,
            )
        )
    assert_same_rows(credit.iv_correlation_selection(spark, data_dir), expected)


def test_vif_elimination_drops_highest_vif_first(spark, rough):
    features = read_loans(rough)[list(NUMERIC_FEATURES)]
    features = features.fillna(features.median()).drop(columns="third_party_7")
    expected = [("third_party_7", 0, None)]
    while (
        vifs := pd.Series(np.linalg.inv(features.corr()).diagonal(), features.columns)
    ).max() > 5:
        expected.append((vifs.idxmax(), len(expected), vifs.max()))
        features = features.drop(columns=vifs.idxmax())
    assert_same_rows(
        credit.vif_elimination(spark, rough),
        expected + [(name, None, vif) for name, vif in vifs.items()],
    )


def test_univariate_scores_match_chi2_and_mutual_information(spark, rough):
    loans = training(rough)
    scores = credit.univariate_feature_scores(spark, rough).toPandas()
    assert scores.sort_values("chi2_rank").chi2.is_monotonic_decreasing and len(
        scores
    ) == len(NUMERIC_FEATURES)

    def mutual_information(bins: np.ndarray) -> float:
        joint = pd.crosstab(bins, loans.target.to_numpy(), normalize=True).to_numpy()
        return (
            joint
            * np.log2(
                np.where(
                    joint > 0, joint / np.outer(joint.sum(axis=1), joint.sum(axis=0)), 1
                )
            )
        ).sum()

    for row in scores.itertuples():
        values = loans[row.feature].fillna(0).clip(lower=0)
        expected = values.sum() * loans.target.value_counts(normalize=True)
        assert row.chi2 == pytest.approx(
            ((values.groupby(loans.target).sum() - expected) ** 2 / expected).sum()
        )
        assert row.information == pytest.approx(
            max(
                mutual_information(assign_quantile_bins(values, range(1, k), k))
                for k in range(2, 11)
            )
        )


def test_stepwise_logit_matches_newton_reference_implementation(spark, data):
    loans, expected = training(data), []
    features = loans[list(NUMERIC_FEATURES)].fillna(loans.median(numeric_only=True))
    while True:
        coefs, std_errors = fit_logit(features.to_numpy(), loans.target.to_numpy())
        p_values = pd.Series(
            [math.erfc(abs(z) / 2**0.5) for z in (coefs / std_errors)[:-1]],
            features.columns,
        )
        if p_values.max() < 0.1:
            break
        expected.append((p_values.idxmax(), len(expected) + 1, None, None))
        features = features.drop(columns=p_values.idxmax())
    expected += [
        (term, None, *stats)
        for term, *stats in zip([*features, "intercept"], coefs, std_errors)
    ]
    assert_same_rows(credit.stepwise_logit(spark, data), expected, tolerance=1e-8)


def test_model_feature_ranking_selects_predictive_features(spark, data):
    ranking = credit.model_feature_ranking(spark, data).toPandas().set_index("feature")
    assert (
        ranking.importance.sum() == pytest.approx(1)
        and ranking.selected.sum() == len(ranking) // 2
    )
    assert ranking.loc["weblog_4", ["importance", "weight"]].tolist() == [0, 0]
    predictive = ranking.loc[["third_party_1", "third_party_2"]]
    assert predictive.selected.any() and predictive.weight.sum() < 0


def test_scorecard_predicts_writes_reports_and_resumes(spark, data, tmp_path):
    result = credit.credit_scorecard(spark, data, str(tmp_path))
    scores = read_loans(data).join(result.toPandas().set_index("loan_id"))
    valid = scores[scores.split == "valid"]
    assert (
        scores.prob.between(0, 1, inclusive="neither").all()
        and auc(valid.target, valid.prob) > 0.68
    )
    assert read_report(tmp_path, "validation")[0]["accuracy_ratio"] == pytest.approx(
        2 * auc(valid.target, valid.prob) - 1
    )
    p_values = {
        row["term"]: row["p_value"]
        for row in read_report(tmp_path, "coefficients")
        if row["term"] != "intercept"
    }
    drop_reasons = {
        row["feature"]: row["reason"] for row in read_report(tmp_path, "dropped")
    }
    assert max(p_values.values()) < 0.1 and (
        drop_reasons["weblog_4"],
        drop_reasons["weblog_5"],
    ) == ("constant", "too often missing")
    assert sorted([*p_values, *drop_reasons, "loan_id", "label", "split"]) == sorted(
        pd.read_parquet(tmp_path / "cleaned")
    )
    for _, bins in (
        pd.read_parquet(tmp_path / "bins/table").query("bin >= 0").groupby("feature")
    ):
        assert len(bins) <= 5 and not {-1, 1} <= set(
            np.sign(np.diff(bins.bads / bins.rows))
        )
    assert_same_rows(
        result, credit.credit_scorecard(spark, str(tmp_path / "gone"), str(tmp_path))
    )
    assert_same_rows(result.drop("split"), score_new_loans(spark, data, str(tmp_path)))


def test_hyperparameter_search_reuses_completed_trials(spark, data, tmp_path):
    credit.loan_default_search(spark, data, str(tmp_path), trials=TRIALS[-1:])
    existing_files = set((tmp_path / "trials").rglob("*.parquet"))
    trials = credit.loan_default_search(spark, data, str(tmp_path)).toPandas()
    assert existing_files < set((tmp_path / "trials").rglob("*.parquet")) and len(
        trials
    ) == len(TRIALS)
    assert (
        trials.index[trials.best].tolist() == [trials.mean_auc.idxmax()]
        and 0.62 < trials.mean_auc.max() < 0.9
    )
    assert trials.positive_weight[0] == pytest.approx(
        1 / training(data).target.mean() - 1
    )


def test_voting_ensemble_predicts_held_out_defaults(spark, data, tmp_path):
    masked_dir = create_data_variant(
        data,
        tmp_path,
        loans="SELECT * REPLACE (if(loan_id % 3 = 0, NULL, target) AS target) FROM loans",
    )
    votes = training(data).join(
        credit.loan_vote_ensemble(spark, masked_dir).toPandas().set_index("loan_id"),
        how="inner",
    )
    assert (
        votes.confidence.between(0.5, 1).all()
        and (votes.hard_vote == votes.soft_vote).mean() > 0.8
    )
    assert auc(votes.target, votes.soft_vote) > 0.6


def test_oversampling_interpolates_between_nearest_neighbours(spark, rough):
    loans = training(rough)
    loans = loans[(loans[list(SIMILARITY_FEATURES)] >= 0).all(axis=1)]
    defaults = loans.loc[loans.target == 1, list(SIMILARITY_FEATURES)]
    synthetic = credit.minority_oversampling(spark, rough).toPandas()
    copy_counts = (
        synthetic.groupby("base_id")["copy"]
        .agg(["max", "nunique"])
        .reindex(defaults.index, fill_value=0)
    )
    assert (
        len(synthetic)
        == len(loans) - 2 * len(defaults)
        == copy_counts["max"].sum()
        == copy_counts["nunique"].sum()
    )
    assert np.ptp(copy_counts["max"]) <= 1
    for base_id, _, neighbour_id, fraction, *point in synthetic.itertuples(index=False):
        start = defaults.loc[base_id]
        end = defaults.loc[neighbour_id]
        assert (
            base_id != neighbour_id
            and 0 <= fraction < 1
            and np.allclose(point, start + fraction * (end - start))
        )
        assert (
            np.linalg.norm(end - start)
            <= np.sort(np.linalg.norm(defaults - start, axis=1))[5] + 1e-9
        )

    points = np.vstack(
        [
            loans.sort_index()[list(SIMILARITY_FEATURES)],
            synthetic.sort_values(["copy", "base_id"])[list(SIMILARITY_FEATURES)],
        ]
    )
    labels = np.append(loans.sort_index().target, np.ones(len(synthetic)))
    distances = np.linalg.norm(points[:, None] - points, axis=2) + np.diag(
        [np.inf] * len(points)
    )
    matches_knn_label = (
        labels[distances.argsort(axis=1, kind="stable")[:, :3]].sum(axis=1) > 1
    ) == labels
    assert_same_rows(
        credit.edited_oversampling(spark, rough).select(*SIMILARITY_FEATURES),
        points[matches_knn_label].tolist(),
    )


def test_revised_woe_applies_to_all_loans_and_is_zero_for_unseen_bins(
    spark, table, tmp_path
):
    rows = [(0, 1.0), (0, 1.0), (1, 1.0), (0, 2.0), (1, 2.0), (1, 2.0)]
    rows += [(0, None), (0, 0.0), (None, -1.0), (None, 9.0)]
    loans_df = table(
        "loan_id long, target int, x double", [(n, *row) for n, row in enumerate(rows)]
    )
    loans_df.write.parquet(str(tmp_path / "loans.parquet"))
    revision = {"merges": {"x": {-2: 0, 2: 1}}, "overrides": {"x": {-3: 7, -1: 8}}}
    bins_df = credit.woe_bin_revision(
        spark, str(tmp_path), str(tmp_path / "out"), ["x"], **revision
    )
    bin0_woe = np.log((3 / 5) / (1 / 3))
    bin1_woe = np.log((1 / 5) / (2 / 3))
    expected = [(-3, -3, 7.0), (-2, 0, bin0_woe), (0, 0, bin0_woe), (1, 1, bin1_woe)]
    assert_same_rows(bins_df.select("bin", "merged_bin", "final_woe"), expected)
    encoded = pd.read_parquet(tmp_path / "out/encoded").sort_values("loan_id")
    assert encoded.x.tolist() == pytest.approx(
        [bin0_woe] * 3 + [bin1_woe] * 3 + [bin0_woe, 7, 0, bin1_woe]
    )
