"""Hand texts to numpy inside tasks, a few megabytes at a time.

A *word* is a longest stretch without space, tab, line feed, vertical tab, form feed or carriage return.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from lurewatch.llm.arrays import (
    binary_array,
    split_by_weight,
    flatten_bytes,
    lengths_to_offsets,
)

CHUNK_BYTES = 2**21

_ROW_BYTES = 32


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """The two columns that text operators read. Leaving the others behind means that none can clash."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
    )


def text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows whose column ``text`` holds about ``CHUNK_BYTES``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in split_by_weight(sizes + _ROW_BYTES, CHUNK_BYTES):
            yield batch.slice(start, end - start)
            # Arrow would otherwise keep what the chunk needed for as long as the worker lives, out of numpy's reach.
            pa.default_memory_pool().release_unused()


def map_texts(
    docs: DataFrame, compute: Callable[[pa.Array], Iterable], outputs: str
) -> DataFrame:
    """Replace the column ``text`` by the columns ``outputs``, which ``compute`` derives from a chunk of texts."""
    schema = StructType([*docs.drop("text").schema, *StructType.fromDDL(outputs)])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            yield pa.record_batch(
                [*chunk.drop_columns("text").columns, *compute(chunk["text"])],
                names=schema.names,
            )

    return docs.mapInArrow(apply, schema)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """The words of a chunk of texts, in order."""

    values: pa.Array
    offsets: np.ndarray  # the words of text i are values[offsets[i]:offsets[i + 1]]
    starts: (
        np.ndarray
    )  # the first byte of each word, counted from the start of the chunk
    lengths: np.ndarray  # in bytes

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, text_offsets = flatten_bytes(texts)
        in_word = ~is_space(data)
        continues = np.zeros(len(data) + 1, bool)
        continues[1:-1] = in_word[1:] & in_word[:-1]
        continues[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues[:-1])
        lengths = np.flatnonzero(in_word & ~continues[1:]) + 1 - starts
        values = binary_array(data[in_word], lengths_to_offsets(lengths))
        return cls(values, np.searchsorted(starts, text_offsets), starts, lengths)

    def coded(self) -> tuple[pa.Array, np.ndarray]:
        """The distinct words, and every word's position among them."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()
