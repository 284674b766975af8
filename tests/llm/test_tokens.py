"""Tests for BPE encoding, decoding and unigram token counts, compared against the tokenizer libraries."""

import hashlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from signalmill.llm import fragments, jobs
from signalmill.llm.bpe import BytePairCodec, decode_ids, encode_texts
from signalmill.llm.merge_trees import MergeRules
from signalmill.llm.token_counts import UnigramCounter, count_tokens
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, load_sample_texts
from tests.support import assert_same_rows, get_sample_data_dir, get_physical_plan

EDGE_CASE_FRAGMENTS = [*"aAsSé×ж.,'1 \n\t ́　Σ", "'ll", "<|endoftext|>", "  ", "the"]
texts_strategy = st.lists(
    st.one_of(st.text(), st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)),
    min_size=1,
    max_size=6,
)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(jobs.get_vocabulary_path(name)))


def reference_token_ids(name: str, texts: list) -> list[list[int]]:
    return [
        library(name).encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def encoded(codec: BytePairCodec, texts: list[str]) -> list[list[int]]:
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(0, 1), max_size=12), st.sampled_from([1, 40]))
def test_merge_rules_apply_leftmost_lowest_rank_pair_first(symbols, repeats):
    rules = [
        (2, 0, 5),
        (0, 0, 2),
        (0, 1, 3),
        (2, 2, 4),
        (1, 3, 6),
        (3, 3, 7),
        (1, 1, 8),
    ]
    expected = symbols * repeats
    while matches := [
        (rank, position)
        for rank, (left, right, _) in enumerate(rules)
        for position in range(len(expected))
        if expected[position : position + 2] == [left, right]
    ]:
        rank, position = min(matches)
        expected[position : position + 2] = [rules[rank][2]]
    size = len(symbols) * repeats
    tokens, offsets = MergeRules(rules).apply(
        np.array(symbols * repeats * 2), np.array([0, size, 2 * size])
    )
    assert tokens.tolist() == expected * 2 and offsets.tolist() == [
        0,
        len(expected),
        2 * len(expected),
    ]


@settings(deadline=None, max_examples=300)
@given(texts_strategy)
def test_encoding_matches_library(byte_codec, word_codec, texts):
    assert encoded(byte_codec, texts) == reference_token_ids(
        jobs.BYTE_VOCABULARY, texts
    )
    assert encoded(word_codec, texts) == reference_token_ids(
        jobs.WORD_VOCABULARY, texts
    )


def test_encoding_is_independent_of_cache_state(word_codec, monkeypatch):
    monkeypatch.setattr(fragments, "CACHE_BYTES", 0)
    texts = [*load_sample_texts()[:40], *EDGE_CASE_TEXTS[1:]]
    assert (
        encoded(word_codec, texts)
        == encoded(word_codec, texts)
        == reference_token_ids(jobs.WORD_VOCABULARY, texts)
    )


@settings(deadline=None)
@given(st.lists(st.one_of(st.integers(0, 255), st.integers(50_000, 50_300))))
def test_decoding_arbitrary_ids_matches_library(byte_codec, ids):
    expected = library(jobs.BYTE_VOCABULARY).decode(ids, skip_special_tokens=False)
    assert byte_codec.decode(np.array(ids, np.uint32), np.array([0, len(ids)])) == [
        expected
    ]


def test_raises_on_unsupported_vocabulary(tmp_path):
    Tokenizer(models.WordLevel({"a": 0}, "a")).save(str(tmp_path / "words.json"))
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(tmp_path / "words.json")


def test_edge_case_rows_round_trip_without_shuffle(byte_codec, odd_documents, odd_rows):
    result = decode_ids(encode_texts(odd_documents, byte_codec), byte_codec)
    assert result.columns == [
        *odd_documents.columns,
        "decoded",
    ] and "Exchange" not in get_physical_plan(result)
    assert_same_rows(
        result.select("doc_id", "decoded"),
        [(doc_id, text or "") for doc_id, text in odd_rows],
    )


def test_round_trip_job_digests_match_library(spark):
    texts = load_sample_texts()
    digests = [
        (
            doc_id,
            len(ids),
            hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, (text, ids) in enumerate(
            zip(texts, reference_token_ids(jobs.BYTE_VOCABULARY, texts))
        )
    ]
    assert_same_rows(
        jobs.token_round_trip(spark, get_sample_data_dir("sf0.001")), digests
    )


def make_unigram_model(scores: dict[str, float], byte_fallback: bool) -> models.Unigram:
    reserved = ["￾", *(f"<0x{byte:02X}>" for byte in range(256) if byte_fallback)]
    return models.Unigram(
        [*((piece, 0.0) for piece in reserved), *scores.items()], 0, byte_fallback
    )


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        min_size=1,
    ),
    st.lists(st.text("ab▁éz", max_size=16), min_size=1, max_size=4),
    st.booleans(),
)
def test_unigram_counts_match_library_for_ties_and_unknown_tokens(
    scores, texts, byte_fallback
):
    model = make_unigram_model(scores, byte_fallback)
    counts = UnigramCounter(scores, byte_fallback).count(pa.array(texts))
    assert counts.tolist() == [len(model.tokenize(text)) for text in texts]


def test_unigram_tie_break_prefers_longest_final_piece():
    counter = UnigramCounter(
        {"a": -1.0, "b": -1.0, "c": -1.0, "bc": -2.0}, byte_fallback=False
    )
    assert counter.count(pa.array(["abc", "a??c"])).tolist() == [2, 3]


def test_document_token_counts_match_library_unigram_model(
    spark, odd_documents, odd_rows
):
    path = jobs.get_vocabulary_path(jobs.PIECE_VOCABULARY)
    processor = SentencePieceProcessor(model_file=str(path))
    model = make_unigram_model(
        {
            processor.id_to_piece(n): processor.get_score(n)
            for n in range(259, len(processor))
        },
        True,
    )

    def get_expected_counts(rows):
        return [
            (doc_id, len(model.tokenize(processor.normalize(text or ""))))
            for doc_id, text in rows
        ]

    counts_df = count_tokens(odd_documents, UnigramCounter.from_sentencepiece(path))
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens"), get_expected_counts(odd_rows)
    )
    assert_same_rows(
        jobs.document_token_counts(spark, get_sample_data_dir("sf0.001")),
        get_expected_counts(enumerate(load_sample_texts())),
    )


def test_empty_input_produces_empty_output(byte_codec, table):
    empty_df = table(DOCUMENTS_SCHEMA, [])
    assert decode_ids(encode_texts(empty_df, byte_codec), byte_codec).isEmpty()
    assert count_tokens(empty_df, UnigramCounter({"a": -1.0}, False)).isEmpty()


def test_text_exceeding_slice_size_is_fully_encoded_and_counted(byte_codec, table):
    repeats = fragments.TOKENISER_SLICE_BYTES // 4 + 1
    long_df = table(DOCUMENTS_SCHEMA, [(0, " the" * repeats)])
    (word_ids,) = reference_token_ids(jobs.BYTE_VOCABULARY, [" the"])
    row = decode_ids(encode_texts(long_df, byte_codec), byte_codec).first()
    assert (
        row.decoded == row.text
        and row.ids == np.array(word_ids * repeats, "<u4").tobytes()
    )
    counter = UnigramCounter({" the": -1.0}, byte_fallback=False)
    assert count_tokens(long_df, counter).select("n_tokens").first()[0] == repeats
