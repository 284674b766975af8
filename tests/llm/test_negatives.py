"""Tests for hard-negative mining, compared against a brute-force reference implementation."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from signalmill.llm import negatives
from signalmill.llm.anchor_trees import (
    score_candidates_with_pruning,
    to_exact_matrices,
    build_spanning_tree,
)
from signalmill.llm.negatives import mine_hard_negatives
from tests.support import assert_same_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_hard_negatives(rows: list[tuple], every: int) -> list[tuple]:
    valid_rows = [
        row
        for row in rows
        if None not in row and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    rows_desc = sorted(valid_rows, key=lambda row: (row[2], row[1]), reverse=True)
    vectors = {
        vec_id: (label, [math.floor(256 * x) for x in vector])
        for vec_id, vector, label in rows_desc
    }
    triplets = []
    for anchor in (vec_id for vec_id in vectors if vec_id % every == 0):
        label, anchor_vector = vectors[anchor]
        scores = {
            other: sum(a * b for a, b in zip(anchor_vector, vectors[other][1]))
            for other in vectors
            if other != anchor
        }
        ranked = sorted(scores, key=lambda other: (-scores[other], other))
        for positive in [other for other in ranked if vectors[other][0] == label][:5]:
            positive_score = scores[positive]
            hard_negatives = [
                n
                for n in ranked
                if vectors[n][0] != label
                and 30 * positive_score <= 100 * scores[n] <= 90 * positive_score
            ]
            triplets += [
                (anchor, positive, rank, n, positive_score, scores[n])
                for rank, n in enumerate(hard_negatives[:10], 1)
            ]
    return triplets


def make_clustered_embeddings(
    count: int, num_clusters: int, dim: int, noise: float
) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(num_clusters, dim))[
        np.arange(count) % num_clusters
    ] + noise * rng.normal(size=(count, dim))


def test_matches_reference_across_tiles_with_ties_and_edge_cases(
    table, at_scale, monkeypatch
):
    monkeypatch.setattr(negatives, "TREE_ANCHORS", 20)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 30)
    monkeypatch.setattr(negatives, "BLOCK_CANDIDATES", 90)
    rows = [
        (n - 100, vector, n % 2 * (n % 9))
        for n, vector in enumerate(make_clustered_embeddings(300, 7, 6, 0.1).tolist())
    ]
    rows += [(n, [0.5, -1.0, 0.25, 0.0, 0.0, 2.0], n % 3) for n in range(300, 360)]
    rows += [
        (400, None, 1),
        (405, [1.0, None], 1),
        (410, [math.nan], 1),
        (415, [-math.inf], 1),
        (420, [1.0], None),
    ]
    rows += [
        (None, [1.0], 1),
        (425, [], 1),
        (430, [0.0] * 6, 0),
        (435, [1.0] * 9, 1),
        (440, [1.0] * 6, 77),
    ]
    rows += [
        (445, [1.0], 88),
        (446, [-1.0], 88),
        *rows[:8],
        (0, [9.0] * 6, 5),
        (450, [3e5, 1 / 3], 0),
        (451, [2e5], 0),
    ]
    conflicting_columns = dict.fromkeys(
        ["id", "vector", "anchor", "rank", "row", "_tile"], lit("extra")
    )
    result = mine_hard_negatives(
        table(EMBEDDINGS_SCHEMA, rows).withColumns(conflicting_columns),
        col("vec_id") % 5 == 0,
    )
    expected = reference_hard_negatives(rows, every=5)
    assert len(expected) > 2000
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    ("least", "greatest"), [(-128, 127), (-128, 128), (-32_769, 100)]
)
def test_matches_reference_at_integer_type_boundaries(table, least, greatest):
    vectors = (
        np.random.default_rng(0).choice(
            [least, least // 2, 0, 1, greatest // 3, greatest], size=(80, 4)
        )
        / 256
    )
    rows = [(n, vector, n % 3) for n, vector in enumerate(vectors.tolist())]
    assert_same_rows(
        mine_hard_negatives(table(EMBEDDINGS_SCHEMA, rows), col("vec_id") % 4 == 0),
        reference_hard_negatives(rows, 4),
    )


def test_score_window_bounds_are_inclusive(table):
    rows = [
        (0, [1.0], "a"),
        (1, [100.0], "a"),
        *[(score, [float(score)], "b") for score in (29, 30, 90, 91)],
    ]
    embeddings_df = table("vec_id int, embedding array<float>, label string", rows)
    result = mine_hard_negatives(embeddings_df, col("vec_id") == 0, scale=1)
    assert_same_rows(result, [(0, 1, 1, 90, 100, 90), (0, 1, 2, 30, 100, 30)])


def test_returns_empty_result_without_rows_or_anchors(table):
    assert mine_hard_negatives(table(EMBEDDINGS_SCHEMA, []), lit(True)).isEmpty()
    assert mine_hard_negatives(
        table(EMBEDDINGS_SCHEMA, [(1, [1.0], 1)]), lit(None).cast("boolean")
    ).isEmpty()


def test_pruning_skips_most_clustered_candidates_without_losing_matches():
    points = np.floor(64 * make_clustered_embeddings(4000, 8, 64, 0.05))
    anchors = points[:400]
    exact_scores = points[:400] @ points.T
    windows = [
        np.array([[0.3 * self_score, 0.9 * self_score]])
        for self_score in exact_scores.diagonal()
    ]
    results = list(score_candidates_with_pruning(anchors, windows, points))
    assert sorted(anchor for anchor, *_ in results) == list(range(400))
    for anchor, scored_indices, scores in results:
        low, high = windows[anchor][0]
        assert set(
            np.flatnonzero(
                (exact_scores[anchor] >= low) & (exact_scores[anchor] <= high)
            )
        ) <= set(scored_indices)
        assert (scores == exact_scores[anchor, scored_indices]).all()
    assert (
        sum(len(scored_indices) for _, scored_indices, _ in results)
        < 0.4 * exact_scores.size
    )


def test_spanning_tree_connects_adjacent_collinear_points():
    children, edges = build_spanning_tree(np.array([[0], [10], [-1], [3], [3]]))
    assert children == [[3, 2], [], [], [1, 4], []] and edges.tolist() == [
        0,
        7,
        1,
        3,
        0,
    ]


def test_raises_when_scores_would_overflow():
    with pytest.raises(ValueError, match="smaller scale"):
        to_exact_matrices(pa.chunked_array([[[2**40]]]))
