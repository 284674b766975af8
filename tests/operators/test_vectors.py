"""Tests for tiled vector operators against brute force, with tiles small enough to cover every code path."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from signalmill.operators import linalg
from signalmill.operators.linalg import SparseMatrix
from signalmill.operators.neighbour_graph import build_neighbour_graph
from signalmill.operators.resampling import edited_nearest_neighbours, smote_oversample
from signalmill.sources import storage
from tests.support import assert_same_rows, get_physical_plan, has_consistent_ranks


@pytest.fixture
def vectors(table):
    return lambda matrix: table(
        "id bigint, vector array<double>", enumerate(np.asarray(matrix, float).tolist())
    )


def brute_force_neighbors(
    sort_keys: np.ndarray, k: int, skip_self: bool
) -> list[tuple]:
    neighbours = []
    for query_id, row in enumerate(sort_keys):
        ranked_ids = [
            int(neighbour_id)
            for neighbour_id in np.argsort(row, kind="stable")
            if not (skip_self and neighbour_id == query_id)
        ]
        neighbours += [
            (query_id, rank, neighbour_id)
            for rank, neighbour_id in enumerate(ranked_ids[:k], start=1)
        ]
    return neighbours


@pytest.mark.parametrize("tile_floats", [40, 10**6])
def test_sparse_product_matches_dense(table, vectors, monkeypatch, tile_floats):
    monkeypatch.setattr(linalg, "TILE_FLOATS", tile_floats)
    rng = np.random.default_rng(4)
    dense = rng.integers(0, 4, (30, 42)) * (rng.random((30, 42)) < 0.2)
    right = rng.integers(-5, 5, (40, 3))
    dense[0], dense[1, :40], dense[1, 41] = 1, 0, 1
    entries_df = table(
        "row bigint, col bigint, weight int",
        [(r, c, dense[r, c]) for r, c in zip(*dense.nonzero())],
    )
    matched_columns = dense[:, :40]
    expected = [
        (n, float(row.sum()), (row @ right * 1.0).tolist())
        for n, row in enumerate(matched_columns)
        if row.any()
    ]
    assert_same_rows(SparseMatrix.of(entries_df).times(vectors(right), 40, 3), expected)


@pytest.mark.parametrize("row_blocks", [1, 2])
def test_sliced_sparse_product_matches_dense(table, vectors, monkeypatch, row_blocks):
    monkeypatch.setattr(linalg, "TILE_FLOATS", 500)
    monkeypatch.setattr(SparseMatrix, "_cuts", lambda *_: (3, 2, row_blocks))
    rng = np.random.default_rng(5)
    dense = rng.integers(0, 4, (30, 102)) * (rng.random((30, 102)) < 0.03)
    right = rng.integers(-5, 5, (100, 7))
    dense[0], dense[1, :100], dense[1, 101] = 1, 0, 1
    entries_df = table(
        "row bigint, col bigint, weight int",
        [(r, c, dense[r, c]) for r, c in zip(*dense.nonzero())],
    )
    expected = [
        (n, float(row.sum()), (row @ right * 1.0).tolist())
        for n, row in enumerate(dense[:, :100])
        if any(row)
    ]
    assert_same_rows(
        SparseMatrix.of(entries_df).times(vectors(right), 100, 7), expected
    )


def test_large_product_limits_vector_replication():
    num_vectors, dim = 3_000_000, 316
    slice_width, col_blocks, row_blocks = SparseMatrix(
        None, 120 * num_vectors, num_vectors
    )._cuts(num_vectors, dim, cores=12)
    assert (
        num_vectors / col_blocks * slice_width <= 2 * linalg.TILE_FLOATS
        and dim / slice_width + col_blocks + row_blocks < 15
    )


def test_smote_requires_at_least_two_points(vectors):
    assert smote_oversample(vectors([[1.0]]), 1, 5).isEmpty()
    synthetic_rows = smote_oversample(vectors([[0.0], [1.0]]), 1, 5).collect()
    assert len(synthetic_rows) == 5 and all(
        row.neighbour_id == 1 - row.base_id for row in synthetic_rows
    )


def test_edited_nearest_neighbours_drops_points_surrounded_by_other_class(table):
    samples = [
        (0.0, 0),
        (1.0, 0),
        (1.5, 1),
        (2.0, 0),
        (3.0, 0),
        (10.0, 1),
        (11.0, 1),
        (12.0, 1),
    ]
    points_df = table(
        "id bigint, vector array<double>, label int",
        [(n, [x], label) for n, (x, label) in enumerate(samples)],
    )
    assert sorted(
        row.id for row in edited_nearest_neighbours(points_df, 1).collect()
    ) == [0, 1, 3, 4, 5, 6, 7]


def test_neighbour_graph_refinement_reaches_target_recall(table):
    points = np.random.default_rng(5).normal(size=(3000, 12))
    points[2800:] = points[0]
    vectors_df = table("id bigint, vector array<double>", enumerate(points.tolist()))
    graph_df, progress = build_neighbour_graph(
        vectors_df, 12, k=5, recall=0.97, first_recall=0.1
    )
    edges = graph_df.toPandas()
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 2 * np.eye(len(unit_vectors))
    assert (
        has_consistent_ranks(edges, ["id"], "cosine", "neighbour_id")
        and not edges.duplicated(["id", "neighbour_id"]).any()
    )
    assert len(edges) == 5 * len(points) and np.allclose(
        edges.cosine, cosines[edges.id, edges.neighbour_id]
    )
    recall = (edges.cosine >= np.sort(cosines)[edges.id, -5] - 1e-9).mean()
    assert progress[0].recall < 0.7 and 0.95 < recall == pytest.approx(
        progress[-1].recall, abs=0.02
    )
    assert progress[-1].compared_share < 0.5
    assert build_neighbour_graph(vectors_df.limit(1), 12, k=5)[0].isEmpty()


def test_neighbour_graph_shuffles_candidate_edges_once(vectors, monkeypatch):
    plans, original_write = [], storage._write_scratch

    def record_plan_and_write(df, *args):
        if {"fresh", "rank"} <= set(df.columns):
            plans.append(get_physical_plan(df))
        return original_write(df, *args)

    monkeypatch.setattr(storage, "_write_scratch", record_plan_and_write)
    build_neighbour_graph(
        vectors(np.random.default_rng(6).normal(size=(400, 16))),
        16,
        3,
        recall=1.0,
        max_rounds=1,
    )
    assert [plan.partition("Union")[0].count("Exchange") for plan in plans] == [1]


def test_large_random_sign_matrix_is_generated_within_multiply_tasks(
    spark, table, monkeypatch
):
    monkeypatch.setattr(linalg, "TILE_FLOATS", 500)
    # The first matrix row has more entries than fit in one Arrow batch.
    dense = np.random.default_rng(6).integers(1, 4, (6, 12_000)) * (
        np.arange(12_000) % np.arange(1, 7)[:, None] == 0
    )
    entries_df = table(
        "row bigint, col bigint, weight int",
        [(r, c, dense[r, c]) for r, c in zip(*dense.nonzero())],
    )
    product_df = SparseMatrix.of(entries_df).times_signs(spark.range(12_000), 12_000, 7)
    assert get_physical_plan(product_df).count(
        "Exchange"
    ) == 1 and "Range" not in get_physical_plan(product_df)
    signs = linalg.random_signs(np.arange(12_000), 7)
    assert_same_rows(
        product_df,
        [(n, float(row.sum()), (row @ signs).tolist()) for n, row in enumerate(dense)],
    )


def measure_peak_memory(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_streamed_tile_keeps_single_copy_of_vectors_in_memory():
    def generate_batches():
        for ids in np.arange(20_000).reshape(20, -1):
            batch_vectors = linalg.to_vectors(
                ids.astype(np.float32)[:, None].repeat(200, axis=1)
            )
            yield pa.record_batch(
                {"id": ids, "cols": pa.nulls(len(ids)), "numbers": batch_vectors}
            )
        weights = linalg.to_vectors(np.float32([[2, 1]]))
        yield pa.record_batch(
            {"id": [7], "cols": [[3, 19_999]], "numbers": weights, "tile": [0]}
        )

    output_batches = []
    assert (
        measure_peak_memory(
            lambda: output_batches.extend(
                linalg._multiply_streamed_tile(generate_batches())
            )
        )
        < 1.5 * 20_000 * 200 * 4
    )
    assert [batch.to_pylist() for batch in output_batches] == [
        [{"id": 7, "weight": 3, "vector": [20_005] * 200, "tile": 0}]
    ]
