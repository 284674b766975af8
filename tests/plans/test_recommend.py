"""Tests for recommendation jobs that have no SQL equivalent or that ingest raw files."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from signalmill.plans import recommend
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    query,
    has_consistent_ranks,
    read_report,
    assert_result_unaffected,
)


def read_top_level_categories(data_dir: str) -> pd.Series:
    return (
        query(
            data_dir,
            "SELECT product_id, split(category_path, '/')[1] AS top FROM products",
        )
        .set_index("product_id")
        .top
    )


def test_late_and_duplicate_reviews_do_not_overwrite_newer_ratings(spark, tmp_path):
    def write_batch(filename: str, reviews: list[tuple]) -> None:
        batch = pd.DataFrame(
            reviews, columns=["review_id", "rating", "review_time"]
        ).assign(user_id=1, product_id=2)
        batch.to_parquet(tmp_path / "in" / filename)

    (tmp_path / "in").mkdir()
    write_batch("b.parquet", [(1, 3.0, 100), (2, 4.0, 100)])
    recommend.latest_rating_merge(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    write_batch("a.parquet", [(2, 4.0, 100), (3, 1.0, 50), (4, np.inf, 200)])
    assert_same_rows(
        recommend.latest_rating_merge(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        ),
        [(1, 2, 2, 4.0, 100, 3)],
    )


def test_assigns_leave_last_out_kfold_and_user_splits(spark, rough, at_scale):
    splits_df = recommend.interaction_splits(spark, rough)
    expected_sql = """
        SELECT review_id, row_number() OVER (PARTITION BY user_id ORDER BY review_time DESC, review_id DESC) = 1,
               if(count(*) OVER product < 5, NULL, (row_number() OVER (product ORDER BY review_id) - 1) % 5)
        FROM reviews WINDOW product AS (PARTITION BY product_id)"""
    assert_same_rows(
        splits_df.drop("user_split"), connect_duckdb(rough).sql(expected_sql).fetchall()
    )
    splits_by_user = (
        splits_df.toPandas()
        .merge(query(rough, "SELECT review_id, user_id FROM reviews"))
        .groupby("user_id")
        .user_split
    )
    assert (
        splits_by_user.nunique().max() == 1
        and 0.65 < (splits_by_user.first() == "train").mean() < 0.95
    )


def converged_rating_objective(
    train: pd.DataFrame, user_vectors: pd.Series, item_vectors: pd.Series
) -> float:
    """Return the objective after 40 more dense ALS iterations, holding the first two factors (the means) fixed."""
    ratings = train.pivot(index="user", columns="item", values="rating")
    user_factors = np.stack(user_vectors[ratings.index])
    item_factors = np.stack(item_vectors[ratings.columns])
    observed = ratings.notna().to_numpy(float)
    residuals = (
        (ratings - user_factors[:, :2] @ item_factors[:, :2].T).fillna(0).to_numpy()
    )

    def solve_factors(
        mask: np.ndarray, targets: np.ndarray, fixed_factors: np.ndarray
    ) -> np.ndarray:
        hessian = np.tensordot(
            mask,
            fixed_factors[:, :, None] * fixed_factors[:, None] + 0.4 * np.eye(28),
            1,
        )
        return np.linalg.solve(hessian, (targets @ fixed_factors)[..., None])[..., 0]

    item_factors = item_factors[:, 2:]
    for _ in range(40):
        user_factors = solve_factors(observed, residuals, item_factors)
        item_factors = solve_factors(observed.T, residuals.T, user_factors)
    squared_norms = (user_factors**2).sum(axis=1)[:, None] + (item_factors**2).sum(
        axis=1
    )
    return (
        observed
        * ((residuals - user_factors @ item_factors.T) ** 2 + 0.4 * squared_norms)
    ).sum()


def converged_recommendations(output_dir: Path) -> pd.DataFrame:
    """Return the top 10 unseen products per user after 600 more dense ALS iterations from the saved factors."""
    topic_mixes, saved_factors = (
        pd.read_parquet(output_dir / name).sort_values("id")
        for name in ("topic_mixes", "factors/items")
    )
    seen_pairs = pd.read_parquet(output_dir / "seen")
    item_factors = np.stack(saved_factors.vector)
    seen = pd.crosstab(seen_pairs.user, seen_pairs["item"]).reindex(
        columns=topic_mixes.id, fill_value=0
    )

    def solve_factors(
        interactions: np.ndarray, fixed_factors: np.ndarray, priors: np.ndarray | float
    ) -> np.ndarray:
        hessian = np.tensordot(
            0.01 + 0.99 * interactions,
            fixed_factors[:, :, None] * fixed_factors[:, None],
            1,
        ) + 0.01 * np.eye(10)
        return np.linalg.solve(
            hessian, (interactions @ fixed_factors + 0.01 * priors)[..., None]
        )[..., 0]

    interactions = seen.to_numpy(float)
    priors = np.stack(topic_mixes.vector)
    for _ in range(600):
        user_factors = solve_factors(interactions, item_factors, 0.0)
        item_factors = solve_factors(interactions.T, user_factors, priors)
    top_indices = np.argsort(
        np.where(interactions, np.inf, -user_factors @ item_factors.T), axis=1
    )[:, :10]
    return pd.DataFrame(
        {
            "user_id": seen.index.repeat(10),
            "product_id": seen.columns[top_indices.ravel()],
        }
    )


def test_next_product_model_beats_baselines_without_holdout_leakage(
    spark, data, tmp_path
):
    valid_actions_sql = "SELECT DISTINCT * FROM user_actions WHERE user_id IS NOT NULL AND product_id IS NOT NULL"
    actions = query(data, f"{valid_actions_sql} ORDER BY action_time, action_id")
    holdout = actions[
        (actions.user_id % 5 == 0) & actions.duplicated("user_id")
    ].drop_duplicates("user_id", keep="last")
    perturbed_select = f"SELECT * REPLACE (if(action_id IN {holdout.action_id.tolist()}, 1, product_id) AS product_id)"
    recs = assert_result_unaffected(
        spark,
        recommend.next_product_model,
        data,
        tmp_path,
        ["hidden_id"],
        user_actions=f"{perturbed_select} FROM user_actions",
    ).toPandas()
    assert has_consistent_ranks(recs, ["user_id"], "score", "product_id") and len(
        recs
    ) == 10 * len(holdout)
    assert set(zip(recs.user_id, recs.hidden_id)) == set(
        zip(holdout.user_id, holdout.product_id)
    )
    popular_products = (
        actions.product_id[actions.user_id % 5 != 0].value_counts().index[:10]
    )
    popularity_mrr = holdout.product_id.map(
        dict(zip(popular_products, 1 / np.arange(1, 11)))
    ).sum() / len(holdout)
    model_mrr = (1 / recs["rank"][recs.product_id == recs.hidden_id]).sum() / len(
        holdout
    )
    assert (
        3 * popularity_mrr
        < model_mrr
        == pytest.approx(
            read_report(tmp_path / "out", "held_out")[0]["reciprocal_rank"]
        )
    )
    history = actions.drop(holdout.index)[::-1].drop_duplicates(
        ["user_id", "product_id"]
    )
    recent_products = history.assign(
        rank=history.groupby("user_id").cumcount() + 1
    ).query("rank <= 10")
    recency_mrr = (
        1 / recent_products.merge(holdout, on=["user_id", "product_id"])["rank"]
    ).sum() / len(holdout)
    assert (
        model_mrr
        > recency_mrr
        == pytest.approx(
            read_report(tmp_path / "out", "recent_products")[0]["reciprocal_rank"]
        )
    )
