"""Load the vocabulary from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

# Field numbers and enum values of the SentencePiece protobuf format.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE, _BYTE_FALLBACK = 3, 35
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_VARINT, _SIZED, _FIXED_SIZES = 0, 2, {1: 8, 5: 4}

SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary. ``scores`` maps each normal piece, with U+2581 replaced by a space, to its score.

    ``ids`` lists their ids in the same order. ``byte_ids`` maps bytes to ids, and ``surfaces`` ids to decoded bytes.
    """

    scores: dict[str, float]
    ids: tuple[int, ...]
    byte_ids: tuple[int, ...]
    surfaces: tuple[bytes, ...]
    is_bpe: bool
    prefix: str

    @classmethod
    def read(cls, path: str) -> PieceModel:
        """Read a unigram or BPE model. It must be lossless: byte fallback enabled and normalization disabled."""
        fields = list(_read_protobuf_fields(Path(path).read_bytes()))
        trainer, normalizer = (
            dict(
                _read_protobuf_fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        if (
            normalizer.get(_CHARACTER_MAP)
            or normalizer.get(_SQUEEZE_SPACES, True)
            or not trainer.get(_BYTE_FALLBACK)
        ):
            raise ValueError(f"{path} is not a lossless model")

        scores = {}
        ids = []
        byte_ids = [0] * 256
        surfaces = []
        for piece_id, piece in enumerate(
            dict(_read_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        ):
            text = piece[_TEXT].decode().replace(SPACE_MARK, " ")
            piece_type = piece.get(_TYPE, _NORMAL)
            if piece_type == _NORMAL and " " not in text.lstrip(" "):
                (scores[text],) = struct.unpack("<f", piece.get(_SCORE, bytes(4)))
                ids.append(piece_id)
                surfaces.append(text.encode())
            elif piece_type == _BYTE:
                byte_ids[int(text[1:-1], 16)] = piece_id
                surfaces.append(bytes.fromhex(text[3:-1]))
            elif piece_type in (_UNKNOWN, _CONTROL):
                surfaces.append(" ⁇ ".encode() if piece_type == _UNKNOWN else b"")
            else:
                raise ValueError(
                    f"{path} has the piece {text!r}, which is user-defined, unused or spans words"
                )
        if (model_type := trainer.get(_MODEL_TYPE, _UNIGRAM)) not in (_UNIGRAM, _BPE):
            raise ValueError(f"{path} is neither a unigram nor a BPE model")
        prefix = " " if normalizer.get(_DUMMY_PREFIX, True) else ""
        return cls(
            scores,
            tuple(ids),
            tuple(byte_ids),
            tuple(surfaces),
            model_type == _BPE,
            prefix,
        )


def _read_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == _VARINT:
            yield field_number, _read_varint(stream)
        else:
            yield field_number, stream.read(
                _read_varint(stream) if wire_type == _SIZED else _FIXED_SIZES[wire_type]
            )


def _read_varint(stream: BytesIO) -> int:
    (byte,) = stream.read(1)
    return byte if byte < 0x80 else byte & 0x7F | _read_varint(stream) << 7
