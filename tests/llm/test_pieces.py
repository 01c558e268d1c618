"""Test SentencePiece encoding and decoding against the reference library."""

import random
import struct
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import settings
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from lurewatch.llm.piece_codec import PieceEncoder, encode_pieces
from lurewatch.llm.piece_model import BYTE, NORMAL, UNKNOWN, USER_DEFINED, PieceModel
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import assert_rows_equal

FRAGMENTS = [
    *" \n\t▁=-.*aeé漢😀𝔘1",
    "  ",
    " " * 17,
    "the",
    "ing",
    "aaaa",
    "====",
    "<s>",
    "<0x41>",
]
# Full-width letters, ligatures, combining marks, Hangul jamo, Unicode spaces and control characters that standard normalization rewrites.
NORMALIZATION_CHARS = (
    "ａｂﬁ½¨ｶﾞ𝔞e\u0301\u0323\u0302\u1100\u1161\u11a8\u00a0\u3000\u200b\t\n\x01\x00▁😀"
)


def build_unigram_model_proto(
    scores: dict[str, float], byte_fallback: bool = True, kind: int = NORMAL
) -> bytes:
    """Build a serialized SentencePiece unigram model protobuf from piece scores."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [
        ("<unk>", 0, UNKNOWN),
        *((f"<0x{byte:02X}>", 0, BYTE) for byte in range(256) if byte_fallback),
    ]
    pieces += [(piece, score, kind) for piece, score in scores.items()]
    score_type_struct = struct.Struct("<BfBB")
    encoded_pieces = (
        encode_field(
            1,
            encode_field(1, text.encode())
            + score_type_struct.pack(0x15, score, 0x18, kind),
        )
        for text, score, kind in pieces
    )
    return (
        b"".join(encoded_pieces)
        + encode_field(2, bytes([0x18, 1, 0x98, 0x02, byte_fallback]))
        + encode_field(3, bytes([0x20, 0]))
    )


def test_unigram_model_selects_most_likely_segmentation(tmp_path):
    rng = random.Random(0)
    path = tmp_path / "unigram.model"
    stems = [
        "".join(letters)
        for size in (2, 3, 4)
        for letters in product("abc", repeat=size)
    ]
    pieces = [
        *"▁abc",
        *rng.sample(stems, 50),
        *(f"▁{stem}" for stem in rng.sample(stems, 20)),
    ]
    path.write_bytes(
        build_unigram_model_proto(
            {piece: -rng.randrange(4, 30) / 4 for piece in pieces}
        )
    )
    texts = [
        "".join(rng.choices("abc é", [9, 9, 9, space_weight, 0.3], k=150))
        for space_weight in (0, 1, 5) * 30
    ]
    encoder = PieceEncoder(PieceModel.load(str(path)))
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts, num_threads=1)
    assert encoder.encode(pa.array(texts), encoder.memory()).to_pylist() == expected


@pytest.mark.parametrize(
    "rules, trims_spaces, byte_fallback",
    [
        ("nmt_nfkc", True, False),
        ("nfkc_cf", False, True),
        ("identity", True, True),
        ("identity", False, False),
    ],
)
def test_models_with_normalization_match_sentencepiece(
    spark, tmp_path, rules, trims_spaces, byte_fallback
):
    rng = random.Random(0)
    path = tmp_path / "normalising.model"
    scores = {
        piece: -rng.randrange(4, 30) / 4
        for piece in [*"▁abefié1각", "ab", "▁a", "fi", "▁fi"]
    }
    # When protobuf messages are concatenated, later field values override earlier ones.
    overrides = SentencePieceNormalizer(
        rule_name=rules
    ).serialized_model_proto() + bytes([0x1A, 2, 0x20, trims_spaces])
    path.write_bytes(build_unigram_model_proto(scores, byte_fallback) + overrides)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(f"{NORMALIZATION_CHARS}abAB    ", k=size % 40))
            for size in range(2000)
        ),
    ]
    processor = SentencePieceProcessor(model_file=str(path))
    expected = processor.encode([text or "" for text in texts], num_threads=1)
    encoded_df = encode_pieces(
        documents(spark, enumerate(texts)),
        PieceModel.load(str(path)),
        with_decoded=True,
    )
    actual = encoded_df.select("doc_id", "ids", "decoded")
    assert_rows_equal(
        actual,
        [(doc_id, ids, processor.decode(ids)) for doc_id, ids in enumerate(expected)],
    )


def test_load_rejects_model_with_user_defined_pieces(tmp_path):
    (tmp_path / "custom.model").write_bytes(
        build_unigram_model_proto({"a": -1.0}, kind=USER_DEFINED)
    )
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel.load(f"{tmp_path}/custom.model")
