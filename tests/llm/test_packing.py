"""Tests for sequence packing with the minimum bin slack heuristic."""

import zlib
from itertools import product

import numpy as np
import pandas as pd
from hypothesis import given
from hypothesis import strategies as st

from signalmill.llm import jobs, packing
from signalmill.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_windows,
    pack_documents,
)
from tests.llm.corpus import DOCUMENTS_SCHEMA, load_sample_texts
from tests.llm.test_tokens import reference_token_ids
from tests.support import assert_same_rows, get_sample_data_dir


def is_contiguous(pieces: pd.DataFrame, group_col: str, start_col: str) -> bool:
    ordered = pieces.sort_values([group_col, start_col])
    return bool(
        (
            ordered.groupby(group_col)["length"].cumsum() - ordered["length"]
            == ordered[start_col]
        ).all()
    )


@given(
    st.dictionaries(st.integers(1, 20), st.integers(1, 3), max_size=5),
    st.integers(0, 40),
)
def test_subset_sum_matches_brute_force_optimum(length_counts, capacity):
    totals = [
        np.dot(counts, list(length_counts))
        for counts in product(*[range(count + 1) for count in length_counts.values()])
    ]
    selected = solve_subset_sum(length_counts.items(), capacity)
    assert all(0 < count <= length_counts[length] for length, count in selected.items())
    assert sum(length * count for length, count in selected.items()) == max(
        total for total in totals if total <= capacity
    )


@given(st.lists(st.integers(1, 32), min_size=1, max_size=40), st.integers(0, 32))
def test_packs_each_token_once_and_only_last_window_may_exceed_max_slack(
    lengths, max_slack
):
    plan = pd.DataFrame(
        pack_windows(lengths, 32, max_slack),
        columns=["piece", "before", "length", "window", "offset"],
    )
    assert (
        plan.groupby("piece")["length"].sum().tolist() == lengths
        and plan["length"].min() > 0
    )
    assert is_contiguous(plan, "piece", "before") and is_contiguous(
        plan, "window", "offset"
    )
    window_lengths = plan.groupby("window")["length"].sum().to_numpy()
    assert window_lengths.max() <= 32 and (window_lengths[:-1] >= 32 - max_slack).all()


def test_finds_optimal_packing_that_first_fit_misses():
    plan = list(pack_windows([5, 4, 4, 3, 2, 2], capacity=10, max_slack=10))
    assert len(plan) == 6 and {window for *_, window, _ in plan} == {0, 1}


def test_manifest_covers_reference_token_ids_with_little_padding(spark):
    pieces = jobs.packing_manifest(spark, get_sample_data_dir("sf0.001")).toPandas()
    ids = [
        np.array([*token_ids, 1], "<u4")
        for token_ids in reference_token_ids(jobs.WORD_VOCABULARY, load_sample_texts())
    ]
    assert pieces.groupby("doc_id")["length"].sum().tolist() == list(map(len, ids))
    assert is_contiguous(pieces, "doc_id", "start") and is_contiguous(
        pieces, "sequence_id", "offset"
    )
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        assert piece.doc_tokens == len(ids[piece.doc_id])
    sequence_lengths = pieces.groupby("sequence_id")["length"].sum()
    assert (
        sequence_lengths.max() <= 2048
        and len(sequence_lengths) <= sequence_lengths.sum() // 2048 + 2
    )


def test_packing_edge_case_rows_is_independent_of_partitioning(
    word_codec, odd_documents, odd_rows, monkeypatch
):
    monkeypatch.setattr(packing, "SHARD_TEXT_BYTES", 3000)
    monkeypatch.setattr(packing, "POOL_BYTES", 4000)
    pieces_df = pack_documents(odd_documents, word_codec, end_id=1, capacity=48)
    assert_same_rows(
        pieces_df,
        pack_documents(odd_documents.repartition(3), word_codec, end_id=1, capacity=48),
    )
    packed_ids = []
    for row in assemble_sequences(pieces_df, pad_id=70_000, capacity=48).collect():
        ids = np.frombuffer(row.ids, "<u4")
        assert (
            len(ids) == (row.length if row.length.bit_count() == 1 else 48)
            and (ids[row.length :] == 70_000).all()
        )
        packed_ids += ids[: row.length].tolist()
    expected = reference_token_ids(jobs.WORD_VOCABULARY, [text for _, text in odd_rows])
    assert sorted(packed_ids) == sorted(
        token for ids in expected for token in [*ids, 1]
    )


def test_empty_input_produces_no_pieces(word_codec, table):
    assert pack_documents(table(DOCUMENTS_SCHEMA, []), word_codec, end_id=1).isEmpty()
