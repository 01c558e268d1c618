"""Pack tokenised documents into as few training sequences as possible, splitting only those that exceed the capacity.

The whole corpus is treated as one bin-packing problem. The plan is built from the length histogram alone; each piece
is then assigned a slot by its rank among pieces of the same length, which avoids a global sort.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
)

from lurewatch.llm.arrays import binary_array, lengths_to_offsets, parent_indices
from lurewatch.llm.packing_plan import GROUPS, Slot, plan_batches, plan_slots
from lurewatch.llm.sharing import share
from lurewatch.llm.staging import stage
from lurewatch.llm.texts import select_id_and_text, text_chunks
from lurewatch.llm.tokens import TOKEN_ID_DTYPE, TextEncoder
from lurewatch.operators.bounded import (
    broadcast_if_small,
    collect_summary,
    create_local_df,
)

CAPACITY = 2048
END_ID = 0


def split_into_pieces(
    docs_df: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenise documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (unsigned 32-bit, little-endian).

    Each document is encoded with a ``tokenizers`` JSON file and terminated with ``end_id``; a null or empty text gives
    only that id. When a document exceeds ``capacity``, its first piece holds the remainder and the others are full.
    Every row produces its own pieces, including duplicates and rows with a null id. Other columns are ignored.
    """
    encoder_bc = share(
        docs_df.sparkSession, TextEncoder(Path(tokenizer_path).read_text("utf-8"))
    )

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = encoder_bc.value.memory()
        for chunk in text_chunks(batches):
            ids, offsets = encoder_bc.value.ids(chunk["text"], cache)
            ids = np.insert(ids, offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            piece_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
            doc_indices = parent_indices(piece_offsets)
            piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
            ends = (
                (doc_lengths[doc_indices] - 1) % capacity + 1 + piece_indices * capacity
            )
            lengths = np.minimum(ends, capacity)
            columns = [
                chunk["doc_id"].take(doc_indices),
                piece_indices.astype(np.int32),
                ends - lengths,
                lengths,
            ]
            token_bytes = binary_array(
                ids, lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize
            )
            yield pa.record_batch(
                [*columns, token_bytes],
                names=["doc_id", "piece", "start", "length", "ids"],
            )

    return select_id_and_text(docs_df).mapInArrow(
        encode_and_split, "doc_id long, piece int, start long, length long, ids binary"
    )


def _rank_pieces_by_length(pieces_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each piece as ``row`` with its zero-based ``rank`` within its ``length``, and the ``count`` per length.

    Pieces are sorted and numbered within each partition. Once these numbers are materialised, the rank is the number
    plus an offset per partition and length, so a very common length does not cause skew.
    """
    sorted_df = pieces_df.sortWithinPartitions("length", "doc_id", "piece").select(
        struct("*").alias("row"), "length"
    )
    id_cols = {"task": spark_partition_id(), "number": monotonically_increasing_id()}
    numbered_df = stage(sorted_df.withColumns(id_cols), "pieces")
    runs_df = numbered_df.groupBy("length", "task").agg(
        count("*").alias("n"), F.min("number").alias("first")
    )
    runs_df = stage(runs_df, "piece-counts")
    rank_offset = (
        F.sum("n").over(Window.partitionBy("length").orderBy("task"))
        - col("n")
        - col("first")
    )
    joined_df = numbered_df.join(
        broadcast_if_small(
            runs_df.select("length", "task", rank_offset.alias("shift"))
        ),
        ["length", "task"],
    )
    counts_df = runs_df.groupBy("length").agg(F.sum("n").alias("count"))
    return joined_df.selectExpr("row", "length", "number + shift AS rank"), counts_df


def pack_pieces(
    pieces_df: DataFrame, capacity: int = CAPACITY, num_groups: int = GROUPS
) -> DataFrame:
    """Add ``sequence_id`` (zero-based) and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    Pieces are contiguous within a sequence. Pieces of equal length, including duplicate rows, are interchangeable and
    are assigned in partition and id order. Other columns are passed through; existing ``sequence_id`` and ``offset``
    columns are overwritten. Empty input gives empty output. A length outside 1 to ``capacity`` raises ``ValueError``.
    """
    ranked_df, counts = _rank_pieces_by_length(pieces_df.drop("sequence_id", "offset"))
    counts = dict(zip(*collect_summary(counts).to_pydict().values()))
    if not all(length is not None and 0 < length <= capacity for length in counts):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    plan = plan_slots(plan_batches(counts, capacity, num_groups))
    # Safe to broadcast: the plan has a few batches per possible length, regardless of the number of pieces.
    slots_df = broadcast(
        create_local_df(
            pieces_df.sparkSession,
            plan,
            ", ".join(f"{name} long" for name in Slot._fields),
        )
    )
    assigned_df = ranked_df.join(slots_df, "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    return assigned_df.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' ``doc_ids``, ``offsets`` and concatenated ``ids``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            expr("parts.doc_id AS doc_ids"),
            expr("parts.offset AS offsets"),
            ids.alias("ids"),
        )
    )
