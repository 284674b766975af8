"""Tests for SentencePiece encoding and decoding, compared against the library on real and synthetic vocabularies."""

import hashlib
import random
import struct
from itertools import product

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from signalmill.llm import jobs, pieces
from signalmill.llm.piece_model import PieceType
from signalmill.llm.pieces import (
    SentencePieceCodec,
    decode_pieces,
    encode_pieces,
    merge_symbols,
)
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, load_sample_texts, words
from tests.support import assert_same_rows, get_sample_data_dir, get_physical_plan


@pytest.fixture(scope="module")
def codec() -> SentencePieceCodec:
    return SentencePieceCodec(jobs.get_vocabulary_path(jobs.PIECE_VOCABULARY))


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=str(jobs.get_vocabulary_path(jobs.PIECE_VOCABULARY))
    )


def make_random_model(seed: int, model_type: int = 2) -> bytes:
    """Build a serialized model with random pieces and settings, tied scores, and unused and user-defined pieces."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([8 * field_number + 2, len(payload)]) + payload

    rng = random.Random(seed)
    byte_fallback, add_dummy_prefix, remove_extra_whitespace, allow_cross_word = (
        seed >> bit & 1 for bit in range(4)
    )
    candidates = [
        "".join(letters)
        for size in (2, 3, 4)
        for letters in product("abé▁", repeat=size)
    ]
    merged_pieces = [
        piece
        for piece in candidates
        if rng.random() < 0.5 and (allow_cross_word or "▁" not in piece.lstrip("▁"))
    ]
    vocabulary = [
        ("<unk>", PieceType.UNKNOWN),
        ("<s>", PieceType.CONTROL),
        ("<a>", PieceType.USER_DEFINED),
        ("<a>b", PieceType.USER_DEFINED),
    ]
    vocabulary += [
        (f"<0x{byte:02X}>", PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    vocabulary += [(letter, PieceType.NORMAL) for letter in "abé▁"]
    vocabulary += [
        (piece, PieceType.UNUSED if rng.random() < 0.2 else PieceType.NORMAL)
        for piece in merged_pieces
    ]
    entries = [
        encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, -rng.randrange(6), 0x18, piece_type),
        )
        for piece, piece_type in vocabulary
    ]
    trainer_spec = bytes([0x18, model_type, 0x98, 0x02, byte_fallback])
    normalizer_spec = bytes([0x18, add_dummy_prefix, 0x20, remove_extra_whitespace])
    return (
        b"".join(entries)
        + encode_field(2, trainer_spec)
        + encode_field(3, normalizer_spec)
    )


def test_merges_lowest_cost_pair_first_and_leftmost_on_ties():
    assert merge_symbols(list("abc"), {"ab": 2, "bc": 1}, {}) == ["a", "bc"]
    assert merge_symbols(list("abc"), {"ab": 1, "bc": 1}, {}) == ["ab", "c"]
    assert merge_symbols(list("aaaaa"), {"aa": 1, "aaa": 2}, {}) == ["aa", "aaa"]
    assert merge_symbols([], {}, {}) == []


def test_edge_case_texts_and_ids_match_library(codec, library):
    rng = random.Random(0)
    fragments = [
        " ",
        "  ",
        " " * 17,
        "▁",
        "\n",
        "\t",
        "the",
        "ing",
        "é",
        "😀",
        "�",
        "<s>",
        "<unk>",
        "<0x41>",
        "7",
        "\0",
    ]
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "".join(rng.choices(fragments, k=size % 12)) for size in range(3000)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)
    candidate_ids = [*range(300), *[library.piece_to_id("▁")] * 30]
    id_lists = library.encode(texts) + [
        rng.choices(candidate_ids, k=size % 7) for size in range(3000)
    ]
    assert codec.decode(pa.array(id_lists)).to_pylist() == [
        library.decode(ids) if ids else "" for ids in id_lists
    ]


@pytest.mark.parametrize("seed", range(16))
def test_synthetic_vocabularies_match_library(tmp_path, seed):
    (tmp_path / "model").write_bytes(make_random_model(seed))
    codec = SentencePieceCodec(tmp_path / "model")
    library = SentencePieceProcessor(model_proto=make_random_model(seed))
    rng = random.Random(seed)
    texts = [
        "".join(rng.choices([*"aaabbéé  ▁x日", "<a>", "<s>"], k=size % 30))
        for size in range(600)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)
    candidate_ids = [
        *range(library.get_piece_size()),
        *[0, 1, library.piece_to_id("▁")] * 60,
    ]
    id_lists = [rng.choices(candidate_ids, k=1 + size % 6) for size in range(600)]
    assert codec.decode(pa.array(id_lists)).to_pylist() == library.decode(id_lists)


def test_raises_on_unigram_model_or_incorrect_merge(tmp_path, monkeypatch):
    (tmp_path / "unigram").write_bytes(make_random_model(0, model_type=1))
    with pytest.raises(ValueError, match="BPE"):
        SentencePieceCodec(tmp_path / "unigram")
    monkeypatch.setattr(pieces, "merge_symbols", lambda symbols, costs, halves: symbols)
    with pytest.raises(RuntimeError, match="merging"):
        SentencePieceCodec(jobs.get_vocabulary_path(jobs.PIECE_VOCABULARY)).encode(
            pa.array(["", "the"])
        )


def test_round_trip_handles_edge_case_rows_and_long_texts(
    table, odd_documents, codec, library
):
    long_df = table(
        DOCUMENTS_SCHEMA, [(30, " ".join(words(3000, 0) * 90)), (31, "abcd" * 40_000)]
    )
    documents_df = odd_documents.unionByName(long_df, allowMissingColumns=True)
    result = decode_pieces(encode_pieces(documents_df, codec), codec)
    assert result.columns == [*documents_df.columns, "decoded"]
    rows = result.collect()
    assert (
        len(rows) == documents_df.count()
        and max(len(row.text or "") for row in rows) > pieces.SLICE_BYTES
    )
    assert all(
        (row.ids, row.decoded) == (library.encode(row.text or ""), row.text or "")
        for row in rows
    )
    assert decode_pieces(
        encode_pieces(table(DOCUMENTS_SCHEMA, []), codec), codec
    ).isEmpty()
    invalid_ids_df = decode_pieces(
        table("ids array<long>", [(None,), ([],), ([1, None, 2**40, -1, 2],)]), codec
    )
    assert_same_rows(invalid_ids_df.select("decoded"), [("",), ("",), (" ⁇ " * 3,)])


def test_round_trip_job_digests_match_library(spark, library):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = enumerate(library.encode(load_sample_texts()))
    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(library.decode(ids)),
        )
        for doc_id, ids in encoded
    ]
    result = jobs.piece_round_trip(spark, get_sample_data_dir("sf0.001"))
    assert get_physical_plan(result).count("ArrowEvalPython") == 2
    assert_same_rows(result, expected)
