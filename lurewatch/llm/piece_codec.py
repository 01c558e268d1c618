"""Encode and decode texts with a SentencePiece model, producing the same ids as the original library."""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from lurewatch.llm.arrays import (
    binary_array,
    split_by_weight,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
)
from lurewatch.llm.piece_lattice import Lattice
from lurewatch.llm.piece_model import NORMAL, UNKNOWN, PieceModel
from lurewatch.llm.piece_normaliser import Normaliser
from lurewatch.llm.sharing import share
from lurewatch.llm.texts import text_chunks
from lurewatch.llm.tokens import SegmentCache

_ID_BATCH_SIZE = 2**21
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class PieceEncoder:
    def __init__(self, model: PieceModel):
        self._normaliser = Normaliser(model)
        self._lattice = Lattice(model)
        self._unknown = model.kinds.index(UNKNOWN)
        # It is safe to split between two bytes that are never adjacent in a piece, such as a letter and the next space.
        self._is_cut = np.ones((256, 256), bool)
        self._is_cut[:, 0x80:0xC0] = False
        data, offsets = flatten_bytes(pa.array(list(model.ids_of(NORMAL))))
        inner_indices = np.setdiff1d(np.arange(len(data)), offsets)
        self._is_cut[data[inner_indices - 1], data[inner_indices]] = False

    def memory(self) -> SegmentCache:
        return SegmentCache(self._encode_segments)

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        words = [
            segment.decode(errors="replace")
            for segment in segments.to_numpy(zero_copy_only=False)
        ]
        return pa.array(self._lattice.encode_words(words), pa.large_binary())

    def encode(self, texts: pa.Array, cache: SegmentCache) -> pa.Array:
        data, offsets = flatten_bytes(self._normaliser.normalised(texts))
        ids, id_offsets = cache.ids(
            data,
            offsets,
            self._is_cut.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]],
        )
        # Collapse consecutive unknown ids within a text into one.
        unknown_indices = np.flatnonzero(ids == self._unknown)
        if (
            duplicate_indices := np.setdiff1d(
                unknown_indices[1:][np.diff(unknown_indices) == 1], id_offsets
            )
        ).size:
            ids = np.delete(ids, duplicate_indices)
            id_offsets = id_offsets - np.searchsorted(duplicate_indices, id_offsets)
        return list_array(ids.view(np.int32), id_offsets)


class PieceDecoder:
    def __init__(self, model: PieceModel):
        self._surfaces = pa.array(model.surfaces(), pa.large_binary())
        self._unknown = model.kinds.index(UNKNOWN)
        has_leading_space = [
            kind == NORMAL and piece[0] == " "
            for piece, kind in zip(model.pieces, model.kinds)
        ]
        self._holds_prefix = (model.dummy_prefix or model.trims_spaces) & np.array(
            has_leading_space
        )
        # Decoded text starts at the first visible piece. If the model trims spaces, a lone space is not visible.
        self._is_visible = pc.binary_length(self._surfaces).to_numpy() > (
            model.trims_spaces & self._holds_prefix
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0))
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        data, byte_offsets = flatten_bytes(self._surfaces.take(ids))
        visible_indices = np.append(np.flatnonzero(self._is_visible[ids]), len(ids))
        first_visible = visible_indices[np.searchsorted(visible_indices, offsets[:-1])]
        prefix_lengths = (
            byte_offsets[first_visible]
            - byte_offsets[offsets[:-1]]
            + np.append(self._holds_prefix[ids], False)[first_visible]
        ).tolist()
        raw_texts = binary_array(data, byte_offsets[offsets]).to_pylist()
        return pa.array(
            [
                _decode_utf8(raw[start:])
                for raw, start in zip(raw_texts, prefix_lengths)
            ],
            pa.string(),
        )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("\ufffd", data.decode(errors="surrogateescape"))


def _map_column(
    df: DataFrame,
    input_col: str,
    output_ddl: str,
    map_fn: Callable[[Iterator], Iterator],
) -> DataFrame:
    """Replace ``input_col`` with the columns declared in ``output_ddl``.

    ``map_fn`` receives batches of a ``row`` struct and the input column, and must yield ``row`` followed by the outputs.
    """
    output_schema = StructType.fromDDL(output_ddl)
    input_df = df.drop(*output_schema.names).select(
        struct("*").withField(input_col, lit(0)).alias("row"), input_col
    )
    return (
        input_df.mapInArrow(
            map_fn, StructType([input_df.schema["row"], *output_schema])
        )
        .select("row.*", *output_schema.names)
        .drop(input_col)
    )


def encode_pieces(
    docs_df: DataFrame, model: PieceModel, with_decoded: bool = False
) -> DataFrame:
    """Replace ``text`` with ``ids``, an array of ints. ``with_decoded`` adds the round-tripped text as ``decoded``.

    Null and empty texts have no ids. Rows are encoded independently, without a shuffle, so duplicates and empty input
    need no special handling. Other columns are passed through; existing columns with the output names are overwritten.
    Decoding returns the normalised text, with the whitespace marker U+2581 as a space. In a model without byte
    fallback, each run of out-of-vocabulary characters becomes one unknown id.
    """
    encoder_bc = share(docs_df.sparkSession, PieceEncoder(model))
    decoder = PieceDecoder(model)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = encoder_bc.value.memory()
        for chunk in text_chunks(batches):
            ids = encoder_bc.value.encode(chunk["text"].cast(pa.string()), cache)
            decoded = {"decoded": decoder.decode(ids)} if with_decoded else {}
            yield pa.record_batch({"row": chunk["row"], "ids": ids, **decoded})

    return _map_column(
        docs_df,
        "text",
        "ids array<int>, decoded string" if with_decoded else "ids array<int>",
        encode_batches,
    )


def decode_pieces(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Replace ``ids`` with the decoded ``text``, overwriting any existing ``text`` and passing other columns through.

    A null list decodes to an empty string. Control ids are dropped, null and unknown ids become U+2047 surrounded by
    spaces, and each invalid UTF-8 byte becomes U+FFFD.
    """
    decoder = PieceDecoder(model)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in split_by_weight(
                batch["ids"].value_lengths().fill_null(0).to_numpy(), _ID_BATCH_SIZE
            ):
                chunk = batch.slice(start, end - start)
                yield pa.record_batch(
                    {"row": chunk["row"], "text": decoder.decode(chunk["ids"])}
                )

    return _map_column(encoded_df, "ids", "text string", decode_batches)
