"""Tests for the next-item model, using synthetic sequences and dense reference computations."""

import numpy as np
import pytest

from signalmill.models import sequences
from signalmill.models.sequences import (
    NextItemModel,
    factorize_transitions,
    fit_mixture,
    with_recent_items,
)
from tests.support import assert_same_rows, collect_rows

HISTORIES_SCHEMA = "user long, item long, age long"
VECTORS_SCHEMA = "id long, vector array<double>"


def make_history_rows(histories: list[list[int]]) -> list[tuple]:
    return [
        (user, item, age)
        for user, items in enumerate(histories)
        for age, item in enumerate(reversed(items))
    ]


def to_dense_matrix(vectors_df) -> np.ndarray:
    return np.array([vector for _, vector in sorted(collect_rows(vectors_df))])


def test_recent_items_span_chunk_boundaries(table, monkeypatch):
    monkeypatch.setattr(sequences, "PIECE_ACTIONS", 3)
    result_df = with_recent_items(
        table(HISTORIES_SCHEMA, make_history_rows([list(range(20)), [7]])), window=4
    )
    expected = [(0, item, 19 - item, list(range(item))[::-1][:4]) for item in range(20)]
    assert_same_rows(result_df, [*expected, (1, 7, 0, [])])


def test_full_rank_factors_reconstruct_smoothed_transition_matrix(table, at_scale):
    histories = [
        *np.random.default_rng(0).zipf(1.6, (40, 9)).clip(max=12).tolist(),
        [0],
    ]
    counts = np.zeros((13, 13))
    for items in histories:
        for gap in range(3):
            np.add.at(counts, (items[: -gap - 1], items[gap + 1 :]), 0.5**gap)
    np.fill_diagonal(counts, 0)
    popularity = np.bincount(np.concatenate(histories)) / sum(map(len, histories))
    actions_df = with_recent_items(
        table(HISTORIES_SCHEMA, make_history_rows(histories)), window=3
    )
    factors = factorize_transitions(actions_df, size=14, damping=2, passes=1)
    expected = (counts + 2 * popularity) / (counts.sum(axis=1, keepdims=True) + 2)
    assert np.allclose(
        to_dense_matrix(factors.users) @ to_dense_matrix(factors.items).T,
        expected,
        atol=1e-5,
    )


def test_successor_ranks_first_when_cycle_length_exceeds_embedding_size(table):
    walks = [[(start + step) % 150 for step in range(12)] for start in range(450)]
    model = NextItemModel.fit(table(HISTORIES_SCHEMA, make_history_rows(walks)))
    query_histories = [walk[: 1 + user % 12] for user, walk in enumerate(walks[:150])]
    top_items = model.recommend(
        table(HISTORIES_SCHEMA, make_history_rows(query_histories)), 1
    ).collect()
    assert (
        np.mean(
            [row.item == (query_histories[row.user][-1] + 1) % 150 for row in top_items]
        )
        > 0.9
        and len(top_items) == 150
    )
    assert model.followers[0] > 0.9 and sum(model.repeats) == 0


def test_fit_mixture_finds_maximum_likelihood_weights(table):
    # The first component always yields one outcome and the second is uniform over both,
    # so observing the other outcome 25% of the time implies a weight of 0.5.
    df = table(
        "chances array<double>", [([1.0, 0.5],)] * 3 + [([0.0, 0.5],), ([0.0, 0.0],)]
    ).coalesce(1)
    assert fit_mixture(df, np.array([9.0, 1.0]), tolerance=1e-6) == pytest.approx(
        [0.5, 0.5], abs=0.01
    )
    assert fit_mixture(df.limit(0), np.array([3.0, 1.0]), tolerance=1e-6).tolist() == [
        0.75,
        0.25,
    ]
