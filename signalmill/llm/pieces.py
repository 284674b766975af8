"""SentencePiece encoding and decoding of a corpus, for BPE models.

Texts are split into words at boundaries that no piece can span. Each distinct word is merged once per task, using a
priority queue of adjacent symbol pairs, and the results are validated in batches against the ``sentencepiece`` library.
"""

import re
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from signalmill.functions.columns import ColumnLike, as_column
from signalmill.llm.batches import (
    flatten_bytes,
    flatten_lists,
    to_list_array,
    whole_text,
    with_kernel_columns,
)
from signalmill.llm.fragments import FragmentCache, split_into_fragments
from signalmill.llm.piece_model import IDENTITY_NORMALIZER_SPEC, PieceType, PieceModel

# The symbol SentencePiece uses to represent a space.
SPACE_MARKER = "▁"
SLICE_BYTES = 2 * 2**20
_ID_TYPE = np.dtype("<i4")
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def merge_symbols(
    symbols: list[str], costs: dict[str, float], reverse_merges: dict[str, tuple | None]
) -> list[str]:
    """Merge adjacent symbols until no pair forms a piece, lowest cost first and leftmost on ties.

    Candidate merges are kept in a heap of ``(cost, left, right, piece)``. An entry becomes stale once either symbol
    changes and is skipped when popped, so ``n`` symbols take ``O(n log n)`` time. Each piece that is a key of
    ``reverse_merges`` has its entry updated in place with the most recent pair found to form it.
    """
    count = len(symbols)
    prev_idx = list(range(-1, count))
    next_idx = list(range(1, count + 1))
    heap = []
    for left in range(count - 1):
        if (piece := symbols[left] + symbols[left + 1]) in costs:
            heap.append((costs[piece], left, left + 1, piece))
            if piece in reverse_merges:
                reverse_merges[piece] = symbols[left], symbols[left + 1]
    heapify(heap)
    while heap:
        _, left, right, piece = heappop(heap)
        if next_idx[left] != right or symbols[left] + symbols[right] != piece:
            continue
        symbols[left], symbols[right] = piece, ""
        successor = next_idx[left] = next_idx[right]
        prev_idx[successor], next_idx[right] = left, -1
        for first, second in ((prev_idx[left], left), (left, successor)):
            if (
                first >= 0
                and second < count
                and (piece := symbols[first] + symbols[second]) in costs
            ):
                heappush(heap, (costs[piece], first, second, piece))
                if piece in reverse_merges:
                    reverse_merges[piece] = symbols[first], symbols[second]
    return list(filter(None, symbols))


def _build_split_table(model: PieceModel) -> np.ndarray:
    """Build a lookup table of whether a text can be split between any two consecutive bytes.

    The pair must not occur in any piece, and the second byte must start a character. Without byte fallback, that
    character must also be in the vocabulary, because consecutive unknown characters collapse into one token.
    """
    vocab = model.ids_of(PieceType.NORMAL, PieceType.UNUSED, PieceType.USER_DEFINED)
    piece_bytes = [piece.replace(SPACE_MARKER, " ").encode() for piece in vocab]
    can_split = np.zeros((256, 256), bool)
    can_split[:, np.arange(256) >> 6 != 0b10] = model.byte_fallback
    can_split[:, [piece[0] for piece in piece_bytes if len(piece) == 1]] = True
    for pair in {pair for piece in piece_bytes for pair in pairwise(piece)}:
        can_split[pair] = False
    return can_split


def _packed(number: int) -> bytes:
    return number.to_bytes(_ID_TYPE.itemsize, "little")


class SentencePieceCodec:
    """Encodes and decodes texts, matching ``sentencepiece`` without BOS/EOS ids or sampling.

    The model file is read on the driver and serialised with the tasks. Every merged word is validated against the
    library. So are the first and then every ``check_every``-th full text of each batch, which covers normalisation,
    splitting and decoding; ``check_every=1`` validates them all, at several times the cost. A mismatch fails the job.
    """

    def __init__(self, path: str | Path, check_every: int = 100):
        if check_every < 1:
            raise ValueError("check_every must be at least 1")
        self._file = Path(path).read_bytes()
        self._check_every = check_every
        self._model = model = PieceModel.parse(self._file)
        self._costs = {
            piece: -model.scores[piece_id]
            for piece, piece_id in model.ids_of(
                PieceType.NORMAL, PieceType.UNUSED
            ).items()
        }
        self._ids = {
            piece: _packed(piece_id)
            for piece, piece_id in model.ids_of(
                *set(PieceType) - {PieceType.UNKNOWN}
            ).items()
        }
        self._unused = list(model.ids_of(PieceType.UNUSED))
        self._unknown = _packed(model.kinds.index(PieceType.UNKNOWN))
        user_defined = sorted(
            model.ids_of(PieceType.USER_DEFINED), key=len, reverse=True
        )
        self._fixed = (
            re.compile(f"({'|'.join(map(re.escape, user_defined))})")
            if user_defined
            else None
        )
        self._breaks = _build_split_table(model)
        self._surfaces = pa.array(
            map(self._surface, model.spellings, model.kinds), pa.large_binary()
        )
        self._cache = FragmentCache(pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of ids."""
        data, offsets = flatten_bytes(
            pa.array(map(self._normalized, texts.to_pylist()), pa.large_string())
        )
        split_points = (
            np.flatnonzero(
                self._breaks.take(data[:-1].astype(np.uint16) << 8 | data[1:])
            )
            + 1
        )
        words, word_offsets = split_into_fragments(data, offsets, split_points)
        packed, packed_offsets = flatten_bytes(
            self._cache.apply(self._encode_words, words)
        )
        ids = to_list_array(
            packed.view(_ID_TYPE), packed_offsets[word_offsets] // _ID_TYPE.itemsize
        )
        _check_matches_reference(
            self._checked(ids),
            self._library.encode(self._checked(texts), num_threads=1),
            "encoding",
        )
        return ids

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text."""
        flat_ids, offsets = flatten_lists(id_lists)
        ids = flat_ids.fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)),
            ids,
            self._model.kinds.index(PieceType.UNKNOWN),
        )
        data, piece_offsets = flatten_bytes(self._surfaces.take(ids))
        # Split at control ids so that the bytes on either side never decode as one character.
        fragments, fragment_offsets = split_into_fragments(
            data, piece_offsets[offsets], piece_offsets[1:][np.diff(piece_offsets) == 0]
        )
        decoded_fragments = list(map(_characters, fragments.to_pylist()))
        prefix_lengths = map(self._added_blanks, np.split(ids, offsets[1:-1]))
        raw_texts = (
            "".join(decoded_fragments[start:end])
            for start, end in pairwise(fragment_offsets)
        )
        texts = pa.array(
            [
                text[prefix_length:]
                for text, prefix_length in zip(raw_texts, prefix_lengths)
            ],
            pa.large_string(),
        )
        expected = [
            self._library.decode(row_ids) if row_ids else ""
            for row_ids in self._checked(to_list_array(ids, offsets))
        ]
        _check_matches_reference(self._checked(texts), expected, "decoding")
        return texts

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._file)

    @cached_property
    def _word_library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._file + IDENTITY_NORMALIZER_SPEC)

    def _checked(self, batch: pa.Array) -> list:
        return batch[:: self._check_every].to_pylist()

    def _normalized(self, text: str) -> str:
        """Apply the model's normalisation, but keep plain spaces, which are faster to find than the space marker."""
        if self._model.maps_characters or self._model.squeezes_blanks:
            text = self._library.normalize(text)
        elif text and self._model.dummy_prefix:
            text = f" {text}"
        return text.replace(SPACE_MARKER, " ")

    def _encode_words(self, words: list[str]) -> list[bytes]:
        words = [word.replace(" ", SPACE_MARKER) for word in words]
        packed = [self._pack(self._pieces(word)) for word in words]
        expected = [
            piece_id
            for ids in self._word_library.encode(words, num_threads=1)
            for piece_id in ids
        ]
        _check_matches_reference(
            b"".join(packed), np.array(expected, _ID_TYPE).tobytes(), "merging"
        )
        return packed

    def _pieces(self, word: str) -> list[str]:
        """Segment a word. User-defined pieces stay intact; unused pieces act as intermediate merges and are split again."""
        if not (self._fixed or self._unused):
            return merge_symbols(list(word), self._costs, {})
        reverse_merges, pieces = dict.fromkeys(self._unused), []
        for i, part in enumerate(self._fixed.split(word) if self._fixed else [word]):
            pieces += (
                [part]
                if i % 2
                else merge_symbols(list(part), self._costs, reverse_merges)
            )
        while any(map(reverse_merges.get, pieces)):
            pieces = [
                subpiece
                for piece in pieces
                for subpiece in reverse_merges.get(piece) or [piece]
            ]
        return pieces

    def _pack(self, pieces: list[str]) -> bytes:
        """Serialise piece ids. Out-of-vocabulary characters use byte fallback if enabled, else one unknown id per run."""
        ids = list(map(self._ids.get, pieces))
        if None not in ids:
            return b"".join(ids)
        for i, piece in enumerate(pieces):
            if ids[i] is None and self._model.byte_fallback:
                ids[i] = b"".join(
                    self._ids[f"<0x{byte:02X}>"] for byte in piece.encode()
                )
            elif ids[i] is None:
                ids[i] = b"" if i and pieces[i - 1] not in self._ids else self._unknown
        return b"".join(ids)

    def _surface(self, piece: str, kind: PieceType) -> bytes:
        match kind:
            case PieceType.CONTROL:
                return b""
            case PieceType.UNKNOWN:
                return self._model.unknown_surface.encode()
            case PieceType.BYTE:
                return bytes.fromhex(piece[3:5])
        return piece.replace(SPACE_MARKER, " ").encode()

    def _added_blanks(self, ids: np.ndarray) -> int:
        """Count the leading spaces to strip: the dummy prefix, or all of them if the model collapses whitespace."""
        model, num_spaces = self._model, 0
        for piece_id in ids if model.dummy_prefix or model.squeezes_blanks else ():
            if model.kinds[piece_id] is not PieceType.CONTROL:
                num_spaces += model.spellings[piece_id].startswith(SPACE_MARKER)
                if (
                    model.spellings[piece_id] != SPACE_MARKER
                    or not model.squeezes_blanks
                ):
                    break
        return num_spaces


def _characters(stretch: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with its own U+FFFD."""
    try:
        return stretch.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub(
            "\N{REPLACEMENT CHARACTER}", stretch.decode(errors="surrogateescape")
        )


def _check_matches_reference(actual: object, expected: object, step: str) -> None:
    if actual != expected:
        raise RuntimeError(f"{step} gave another result than the sentencepiece library")


def encode_pieces(
    documents: DataFrame, codec: SentencePieceCodec, text: ColumnLike = "text"
) -> DataFrame:
    """Add an ``ids`` column with the piece ids of each full text, replacing any existing column of that name.

    Rows are encoded independently, without a shuffle: duplicates are preserved, other columns pass through, and empty
    input gives an empty result. A null or empty text yields no ids. Pairs with equal scores merge leftmost first. A
    very long text needs tens of bytes of memory per input byte, and hundreds per character of its longest word.
    """

    def encode(texts: pa.Array) -> dict:
        return {"ids": codec.encode(texts)}

    return with_kernel_columns(
        documents, encode, "ids array<int>", whole_text(text), slice_bytes=SLICE_BYTES
    )


def decode_pieces(
    rows: DataFrame, codec: SentencePieceCodec, ids: ColumnLike = "ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text of each row's ids, replacing any existing column of that name.

    A null or empty array decodes to an empty string, and control ids produce no output. Null or out-of-range ids
    decode as the unknown piece. Rows are processed independently, as in :func:`encode_pieces`.
    """

    def decode(id_lists: pa.Array) -> dict:
        return {"decoded": codec.decode(id_lists)}

    return with_kernel_columns(
        rows, decode, "decoded string", as_column(ids), slice_bytes=SLICE_BYTES
    )
