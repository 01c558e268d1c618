"""Read a SentencePiece model file: unigram or BPE, with or without normalisation rules and byte fallback."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from pathlib import Path

# The symbol that SentencePiece uses to escape spaces in pieces.
SPACE_MARK = "\u2581"

# Enum values of the piece and model types in the protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_UNIGRAM, _BPE = 1, 2

# Field numbers of the protobuf messages.
_MODEL_FIELDS = {1: "pieces", 2: "trainer", 3: "normalizer", 5: "denormalizer"}
_PIECE_FIELDS = {1: "text", 2: "score", 3: "kind"}
_TRAINER_FIELDS = {3: "model_type", 24: "space_as_suffix"}
_NORMALIZER_FIELDS = {
    2: "rules",
    3: "dummy_prefix",
    4: "trims_spaces",
    5: "marks_spaces",
}


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while data[offset] & 0x80:
        value = value | (data[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | data[offset] << shift, offset + 1


def _fields(message: bytes, field_names: dict[int, str]) -> dict[str, list]:
    """Parse a protobuf message into a list of values per field name: integers for varints, otherwise bytes."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (4 if tag & 7 == 5 else 8, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        fields[field_names.get(tag >> 3)].append(value)
    return fields


def _merge_messages(messages: list[bytes], field_names: dict[int, str]) -> dict:
    return {
        name: values[-1]
        for name, values in _fields(b"".join(messages), field_names).items()
    }


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary indexed by piece id, with spaces unescaped. Unigram models sum scores; BPE ranks merges by them."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    is_bpe: bool
    dummy_prefix: bool = True
    trims_spaces: bool = False
    rules: bytes = b""

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        model = _fields(Path(path).read_bytes(), _MODEL_FIELDS)
        trainer = _merge_messages(model["trainer"], _TRAINER_FIELDS)
        normalizer = _merge_messages(model["normalizer"], _NORMALIZER_FIELDS)
        pieces = [_merge_messages([piece], _PIECE_FIELDS) for piece in model["pieces"]]
        kinds = [piece.get("kind", NORMAL) for piece in pieces]
        model_type = trainer.get("model_type", _UNIGRAM)
        unsupported_features = {
            "rewrites decoded text": _merge_messages(
                model["denormalizer"], _NORMALIZER_FIELDS
            ).get("rules"),
            "does not mark spaces as a prefix": trainer.get("space_as_suffix")
            or not normalizer.get("marks_spaces", 1),
            "is neither unigram nor BPE": model_type not in (_UNIGRAM, _BPE),
            "has user-defined or unused pieces": USER_DEFINED in kinds
            or UNUSED in kinds,
        }
        if errors := [
            reason for reason, is_present in unsupported_features.items() if is_present
        ]:
            raise ValueError(f"The model {path} {' and '.join(errors)}")
        texts = [piece["text"].decode().replace(SPACE_MARK, " ") for piece in pieces]
        scores = [
            struct.unpack("<f", piece.get("score", bytes(4)))[0] for piece in pieces
        ]
        dummy_prefix, trims_spaces = (
            bool(normalizer.get(name, True))
            for name in ("dummy_prefix", "trims_spaces")
        )
        return cls(
            texts,
            scores,
            kinds,
            model_type == _BPE,
            dummy_prefix,
            trims_spaces,
            normalizer.get("rules", b""),
        )

    def ids_of(self, kind: int) -> dict[str, int]:
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == kind
        }

    def byte_ids(self) -> list[int]:
        """Return the piece id of each byte value. Without byte fallback, all bytes map to the unknown id."""
        ids = self.ids_of(BYTE)
        return (
            [ids[f"<0x{byte:02X}>"] for byte in range(256)]
            if ids
            else [self.kinds.index(UNKNOWN)] * 256
        )

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes of each piece id."""
        special_surfaces = {CONTROL: b"", UNKNOWN: " \u2047 ".encode()}
        return [
            (
                bytes.fromhex(piece[3:5])
                if kind == BYTE
                else special_surfaces.get(kind, piece.encode())
            )
            for piece, kind in zip(self.pieces, self.kinds)
        ]
