"""Parse the parts of a SentencePiece model file that are needed for encoding and decoding."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum

# SentencePiece protobuf field numbers, one line per message: ModelProto, SentencePiece, TrainerSpec, NormalizerSpec.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_SPELLING, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_BLANK_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_BLANKS = 4
_ESCAPE_BLANKS = 5
_BPE_MODEL_TYPE = 2

# Append to a model file to override its normaliser: no character map, dummy prefix or whitespace collapsing.
IDENTITY_NORMALIZER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


class PieceType(IntEnum):
    """Piece types, with the enum values used in the model file."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    end = offset
    while message[end] & 0x80:
        end += 1
    return (
        sum(
            (byte & 0x7F) << (7 * i) for i, byte in enumerate(message[offset : end + 1])
        ),
        end + 1,
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield protobuf ``(field number, value)`` pairs. The library does not expose model type or user-defined pieces."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        value, offset = (
            _read_varint(message, offset)
            if wire_type in (0, 2)
            else (8 if wire_type == 1 else 4, offset)
        )
        if wire_type:
            value, offset = message[offset : offset + value], offset + value
        yield field_number, value


@dataclass(frozen=True)
class PieceModel:
    """A BPE model's vocabulary pieces, in id order, and its settings."""

    spellings: list[str]
    scores: list[float]
    kinds: list[PieceType]
    byte_fallback: bool
    unknown_surface: str
    maps_characters: bool
    dummy_prefix: bool
    squeezes_blanks: bool

    @classmethod
    def parse(cls, model_proto: bytes) -> "PieceModel":
        """Parse a serialised model. Reject non-BPE models and those with non-standard whitespace or a denormaliser."""
        fields = list(_fields(model_proto))
        trainer, normalizer, denormalizer = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == section
                    )
                )
            )
            for section in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        if trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE:
            raise ValueError("expected a SentencePiece model of type BPE")
        if (
            trainer.get(_BLANK_AS_SUFFIX)
            or not normalizer.get(_ESCAPE_BLANKS, 1)
            or denormalizer.get(_CHARACTER_MAP)
        ):
            raise ValueError(
                "expected a model that marks blanks at the start of words and has no denormaliser"
            )
        pieces = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        return cls(
            spellings=[piece[_SPELLING].decode() for piece in pieces],
            scores=[
                struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
            ],
            kinds=[PieceType(piece.get(_KIND, PieceType.NORMAL)) for piece in pieces],
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            maps_characters=bool(normalizer.get(_CHARACTER_MAP)),
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, 1)),
            squeezes_blanks=bool(normalizer.get(_SQUEEZE_BLANKS, 1)),
        )

    def ids_of(self, *piece_types: PieceType) -> dict[str, int]:
        """Return a mapping from piece string to id for pieces of the given types."""
        return {
            self.spellings[piece_id]: piece_id
            for piece_id, piece_type in enumerate(self.kinds)
            if piece_type in piece_types
        }
