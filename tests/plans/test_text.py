"""Tests for text jobs that have no SQL equivalent or that ingest raw files."""

import json

import numpy as np
import pandas as pd
import pytest

from signalmill.plans import text
from tests.support import (
    query,
    has_consistent_ranks,
    read_report,
    assert_result_unaffected,
)

REVIEW_TERMS_SQL = r"""
    SELECT review_id, product_id, regexp_extract_all(lower(review_text), '[\p{L}\p{Nd}]{2,}') AS words,
           len(regexp_extract_all(review_text, '[^\t-\r ]+')) AS length
    FROM reviews WHERE review_text IS NOT NULL"""


def read_reviews_with_known_words(data_dir: str) -> pd.DataFrame:
    reviews = query(data_dir, REVIEW_TERMS_SQL)
    doc_freqs = reviews.words.map(set).explode().value_counts()
    vocabulary = set(doc_freqs[doc_freqs.between(50, len(reviews) / 5)].index)
    return reviews.assign(
        words=[
            [word for word in words if word in vocabulary] for words in reviews.words
        ]
    )


@pytest.mark.parametrize("job", [text.listing_price_model, text.listing_price_stack])
def test_price_models_beat_mean_baseline_without_validation_leakage(
    spark, data, tmp_path, job
):
    inflated_prices_sql = "SELECT * REPLACE (if(product_id % 20 = 0 AND price >= 1, 9 * price, price) AS price) FROM products"
    predictions = assert_result_unaffected(
        spark, job, data, tmp_path, products=inflated_prices_sql
    ).toPandas()
    prices = query(
        data, "SELECT product_id, ln(1 + price) AS actual FROM products"
    ).merge(predictions, how="left")
    valid = prices[prices.split == "valid"]
    train_mean = prices.actual[prices.split == "train"].mean()
    assert prices.predicted_price.between(0, 1e9).all()
    assert np.linalg.norm(
        valid.actual - np.log1p(valid.predicted_price)
    ) < 0.6 * np.linalg.norm(valid.actual - train_mean)


def test_category_trees_classify_products_without_label_leakage(spark, data, tmp_path):
    path_expr = "if(product_id % 5 = 0, 'x' || category_path, category_path)"
    relabelled_sql = f"SELECT * REPLACE ({path_expr} AS category_path) FROM products"
    predictions = assert_result_unaffected(
        spark,
        text.product_category_trees,
        data,
        tmp_path,
        ["actual"],
        products=relabelled_sql,
    ).toPandas()
    assert (
        len(predictions)
        == len(query(data, "FROM products"))
        * predictions.actual[predictions.split == "train"].nunique()
    )
    assert np.allclose(predictions.groupby("product_id").prob.sum(), 1)
    assert has_consistent_ranks(predictions, ["product_id"], "prob", "category")
    hit_rate = (
        predictions.query("split == 'valid' and rank == 1")
        .eval("category == actual")
        .mean()
    )
    assert (
        0.4
        < hit_rate
        == pytest.approx(read_report(tmp_path / "out", "hit_rates")[0]["hit_rate_1"])
    )
