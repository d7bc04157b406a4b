"""Parse the pieces, scores and normalization settings from a SentencePiece model file."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor

SPACE_MARKER = "▁"
# Number of low bits in a merge priority, below the rank, that encode its position (leftmost is highest).
POSITION_BITS = 12

# Field numbers and enum values from the model file's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE = 3
_MODEL_KIND, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_ADDS_SPACE = 3
_SQUEEZES_SPACES = 4
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6

# Appending these fields to a serialized model disables its character map, dummy prefix and extra whitespace removal.
_DISABLED_NORMALIZER_FIELDS = [
    _CHARACTER_MAP << 3 | 2,
    0,
    _ADDS_SPACE << 3,
    0,
    _SQUEEZES_SPACES << 3,
    0,
]
IDENTITY_NORMALIZER_SPEC = bytes(
    [
        _NORMALIZER << 3 | 2,
        len(_DISABLED_NORMALIZER_FIELDS),
        *_DISABLED_NORMALIZER_FIELDS,
    ]
)


@dataclass(frozen=True, eq=False)
class PieceModel:
    """A SentencePiece unigram or BPE model. Pieces are stored with a plain space in place of ``SPACE_MARKER``."""

    serialized: bytes
    is_bpe: bool
    adds_space: bool
    rewrites_text: bool
    ids: dict[str, int]
    scores: dict[str, float]
    unknown_id: int
    byte_ids: list[int]
    surfaces: list[bytes]

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a model file. User-defined pieces, unused pieces and whitespace as a suffix are not supported."""
        serialized = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=serialized)
        fields = list(_iter_protobuf_fields(serialized))
        trainer_spec, normalizer_spec = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER)
        )
        piece_types = [
            dict(_iter_protobuf_fields(value)).get(_PIECE_TYPE, _NORMAL)
            for field_number, value in fields
            if field_number == _PIECES
        ]
        model_type = trainer_spec.get(_MODEL_KIND, _UNIGRAM)
        has_unsupported_pieces = not set(piece_types) <= {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        }
        if (
            model_type not in (_UNIGRAM, _BPE)
            or has_unsupported_pieces
            or trainer_spec.get(_SPACE_AS_SUFFIX)
        ):
            raise ValueError(f"{path} is not a plain unigram or BPE model")

        pieces = [
            piece.replace(SPACE_MARKER, " ")
            for piece in processor.id_to_piece(list(range(len(piece_types))))
        ]
        ids = {
            pieces[piece_id]: piece_id
            for piece_id, piece_type in enumerate(piece_types)
            if piece_type == _NORMAL
        }
        byte_ids = [
            processor.piece_to_id(f"<0x{value:02X}>")
            for value in range(256)
            if _BYTE in piece_types
        ]
        surfaces = {piece_id: piece.encode() for piece, piece_id in ids.items()}
        surfaces |= {
            piece_id: bytes([value]) for value, piece_id in enumerate(byte_ids)
        }
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        return cls(
            serialized=serialized,
            is_bpe=model_type == _BPE,
            adds_space=bool(normalizer_spec.get(_ADDS_SPACE, True)),
            rewrites_text=bool(
                normalizer_spec.get(_CHARACTER_MAP)
                or normalizer_spec.get(_SQUEEZES_SPACES, True)
            ),
            ids=ids,
            scores={
                piece: processor.get_score(piece_id) for piece, piece_id in ids.items()
            },
            unknown_id=processor.unk_id(),
            byte_ids=byte_ids,
            surfaces=[
                surfaces.get(piece_id, b"") for piece_id in range(len(piece_types))
            ],
        )

    def merge_priorities(self) -> dict[str, list[int]]:
        """Return the merge priorities of each piece reachable by BPE, ranked by score and then leftmost position."""
        ranks = {
            score: rank for rank, score in enumerate(sorted(set(self.scores.values())))
        }
        priorities = {}
        for piece in self.ids:
            boundaries, merges = list(range(len(piece) + 1)), []
            while candidates := [
                (
                    (ranks[self.scores[piece[start:stop]]] << POSITION_BITS) - start,
                    middle,
                )
                for start, middle, stop in zip(
                    boundaries, boundaries[1:], boundaries[2:]
                )
                if piece[start:stop] in self.scores
            ]:
                priority, middle = max(candidates)
                merges.append(priority)
                boundaries.remove(middle)
            if len(boundaries) == 2:
                priorities[piece] = merges
        return priorities

    def word_breaks(self) -> np.ndarray:
        """Return a lookup table of safe split points, indexed by byte pair as a little-endian integer.

        A pair can be split if its second byte starts a UTF-8 character and no piece contains the pair.
        """
        breaks = np.ones((256, 256), bool)
        breaks[:, 0x80:0xC0] = False
        for pair in {pair for piece in self.ids for pair in pairwise(piece.encode())}:
            breaks[pair] = False
        return breaks.T.ravel()


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _decode_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _decode_varint(message, offset)
        else:
            size, offset = (
                _decode_varint(message, offset)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _decode_varint(message: bytes, start: int) -> tuple[int, int]:
    stop = (
        next(offset for offset in range(start, len(message)) if message[offset] < 0x80)
        + 1
    )
    return (
        sum(
            (byte & 0x7F) << 7 * index for index, byte in enumerate(message[start:stop])
        ),
        stop,
    )
