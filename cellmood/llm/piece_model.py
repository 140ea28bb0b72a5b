"""Vocabulary parser for SentencePiece ``.model`` files."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

# Protobuf field numbers for the model, piece, trainer and normalizer messages, respectively.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4

SPACE_MARK = "\u2581"
UNKNOWN_SURFACE = " \u2047 "


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary indexed by id, with whitespace markers replaced by spaces."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    model_type: int
    dummy_prefix: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a lossless unigram or BPE model (byte fallback enabled, no normalization)."""
        fields = list(_fields(content))
        entries = [
            dict(_fields(value)) for number, value in fields if number == _PIECES
        ]
        trainer, normalizer = (
            dict(
                _fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        model = cls(
            pieces=tuple(
                entry[_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries
            ),
            scores=tuple(
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ),
            kinds=tuple(entry.get(_KIND, NORMAL) for entry in entries),
            model_type=trainer.get(_MODEL_TYPE, UNIGRAM),
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
        )
        unsupported = {
            "is neither unigram nor BPE": model.model_type not in (UNIGRAM, BPE),
            "has no byte fallback": model.kinds.count(BYTE) != 256,
            "has user-defined or unused pieces": {USER_DEFINED, UNUSED}
            & set(model.kinds),
            "normalizes characters": normalizer.get(_CHARACTER_MAP),
            "drops extra spaces": normalizer.get(_SQUEEZE_SPACES, True),
            "puts spaces after words": trainer.get(_SPACE_AS_SUFFIX),
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ValueError(
                f"Cannot use a SentencePiece model that {' and '.join(reasons)}"
            )
        return model

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each piece id."""
        special_surfaces = {UNKNOWN: UNKNOWN_SURFACE, CONTROL: ""}
        return [
            (
                bytes([int(piece[1:-1], 16)])
                if kind == BYTE
                else special_surfaces.get(kind, piece).encode()
            )
            for piece, kind in zip(self.pieces, self.kinds)
        ]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        elif wire_type in (1, 2, 5):
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        else:
            raise ValueError("This is not a SentencePiece model")
        yield number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] >= 128:
        value = value | (message[pos] - 128) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
