"""Parse the vocabulary and settings from a SentencePiece BPE model file."""

import struct
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

# Piece types, matching the enum values in the model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)

# Field numbers of the file's protocol buffer messages.
_MODEL_FIELDS = {1: "piece", 2: "trainer", 3: "normalizer", 5: "denormalizer"}
_PIECE_FIELDS = {1: "text", 2: "score", 3: "kind"}
_TRAINER_FIELDS = {
    3: "algorithm",
    24: "space_as_suffix",
    35: "byte_fallback",
    42: "end_id",
    44: "unknown",
}
_NORMALIZER_FIELDS = {
    2: "character_map",
    3: "dummy_prefix",
    4: "squeeze_spaces",
    5: "escape_spaces",
}
_BPE = 2


class SentencePieceModel(NamedTuple):
    """Piece texts, scores and types indexed by token id, plus the tokenizer settings."""

    texts: list[str]
    scores: list[float]
    kinds: list[int]
    end_id: int
    dummy_prefix: bool
    unknown_text: str


def read_sentencepiece_model(path: str) -> SentencePieceModel:
    """Load a BPE model with byte fallback and identity normalization.

    Raises ``ValueError`` for any other model configuration.
    """
    fields = list(_parse_fields(Path(path).read_bytes(), _MODEL_FIELDS))
    pieces = [
        dict(_parse_fields(value, _PIECE_FIELDS))
        for name, value in fields
        if name == "piece"
    ]
    specs = dict(fields)
    trainer = dict(_parse_fields(specs.get("trainer", b""), _TRAINER_FIELDS))
    normalizer = dict(_parse_fields(specs.get("normalizer", b""), _NORMALIZER_FIELDS))
    denormalizer = dict(
        _parse_fields(specs.get("denormalizer", b""), _NORMALIZER_FIELDS)
    )
    kinds = [piece.get("kind", NORMAL) for piece in pieces]
    unsupported_checks = {
        "is not BPE": trainer.get("algorithm") != _BPE,
        "has no byte fallback": not trainer.get("byte_fallback"),
        "has no end id": trainer.get("end_id", 2) >= len(pieces),
        "puts spaces after words": trainer.get("space_as_suffix"),
        "maps characters": normalizer.get("character_map")
        or denormalizer.get("character_map"),
        "squeezes spaces": normalizer.get("squeeze_spaces", True),
        "does not escape spaces": not normalizer.get("escape_spaces", True),
        "has user-defined or unused pieces": USER_DEFINED in kinds or UNUSED in kinds,
    }
    if errors := [reason for reason, failed in unsupported_checks.items() if failed]:
        raise ValueError(f"{path} is not supported: it {', '.join(errors)}")
    return SentencePieceModel(
        texts=[piece["text"].decode() for piece in pieces],
        scores=[
            struct.unpack("<f", piece.get("score", bytes(4)))[0] for piece in pieces
        ],
        kinds=kinds,
        end_id=trainer.get("end_id", 2),
        dummy_prefix=bool(normalizer.get("dummy_prefix", True)),
        unknown_text=trainer.get("unknown", " \u2047 ".encode()).decode(),
    )


def _parse_fields(
    message: bytes, field_names: dict[int, str]
) -> Iterator[tuple[str, int | bytes]]:
    """Yield (name, value) for the requested protobuf fields: varints as ints, others as bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        if field_number in field_names:
            yield field_names[field_number], value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("The model file is damaged")
