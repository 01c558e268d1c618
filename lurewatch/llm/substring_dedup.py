"""Remove every passage that occurs more than once, without shuffling a row per word.

1. Recompression assigns each word window an anchor symbol, identical for equal windows. Adjacent windows usually
   share a symbol and are merged into one *span*. Spans whose symbol occurs once in the corpus contain no duplicates.
2. If a span exactly matches another span, all its windows are duplicates. This handles exact copies and the interior
   of shared passages with one row per span.
3. If a symbol appears in different contexts, one representative span per context is verified window by window.

Word sequences are compared by their 128-bit XXH3 digest. All counts use partial aggregation and all joins support
skew splitting, so a passage may appear in any number of documents.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, count, lit, struct
from pyspark.sql.types import StructType

from lurewatch.llm.arrays import (
    binary_array,
    expand_ranges,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    run_offsets,
)
from lurewatch.llm.recompression import window_anchors
from lurewatch.llm.rows import ROW_KEY, join_by_key, row_key
from lurewatch.llm.staging import stage
from lurewatch.llm.texts import Words, select_id_and_text, text_chunks

WINDOW_WORDS = 35

# The word range [start, end) of one row, and its digest.
_PASSAGE_SCHEMA = "key_id long, key_text int, start int, end int, digest binary"
_PASSAGE_KEY = [*ROW_KEY, "start", "end"]
_DIGEST_BATCH_SIZE = 2**16


def _compute_digests(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Compute the digest of each word range in a chunk."""
    all_words = list_array(words.values, np.array([0, len(words.values)]))
    joined_text = pc.binary_join(all_words, pa.scalar(b" ", pa.large_binary()))[
        0
    ].as_py()
    byte_offsets = lengths_to_offsets(words.lengths + 1)
    digests = bytearray()
    for batch_start in range(0, len(starts), _DIGEST_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + _DIGEST_BATCH_SIZE)
        bounds = zip(
            byte_offsets[starts[batch_slice]].tolist(),
            (byte_offsets[ends[batch_slice]] - 1).tolist(),
        )
        digests += b"".join(
            [xxhash.xxh3_128_digest(joined_text[start:end]) for start, end in bounds]
        )
    return binary_array(
        np.frombuffer(digests, np.uint8), 16 * np.arange(len(starts) + 1)
    )


def _build_passage_batch(
    chunk: pa.RecordBatch, words: Words, starts: np.ndarray, ends: np.ndarray, **columns
) -> pa.RecordBatch:
    """Build one row per word range, converting chunk-relative positions to document-relative ones."""
    row_indices = np.searchsorted(words.offsets, starts, "right") - 1
    keys = {name: chunk[name].take(row_indices) for name in ROW_KEY}
    start, end = (
        (bound - words.offsets[row_indices]).astype(np.int32)
        for bound in (starts, ends)
    )
    return pa.record_batch({**keys, "start": start, "end": end, **columns})


def _flatten_ranges(lists: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a column of range lists into chunk-relative start and end word positions."""
    ranges = lists.flatten()
    doc_offsets = np.repeat(
        words.offsets[:-1], lists.value_lengths().fill_null(0).to_numpy()
    )
    return (
        doc_offsets + ranges.field("start").to_numpy(),
        doc_offsets + ranges.field("end").to_numpy(),
    )


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and merge overlapping ranges. Adjacent ranges stay separate, so none crosses a document boundary."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = ends[:-1] <= starts[1:]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def _find_anchor_spans(docs: DataFrame, window_size: int) -> DataFrame:
    """Return each span with its ``symbol`` and its count of ``anchors``, which can exceed one in periodic text."""

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            words = Words.of(chunk["text"])
            vocab, codes = words.coded()
            word_hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, vocab.to_numpy(zero_copy_only=False)),
                np.uint64,
            )
            window_counts = np.maximum(np.diff(words.offsets) - window_size + 1, 0)
            window_starts = expand_ranges(words.offsets[:-1], window_counts)
            row_indices = np.repeat(
                np.arange(len(chunk), dtype=np.int32), window_counts
            )
            symbols, positions = (
                column[window_starts]
                for column in window_anchors(word_hashes[codes], window_size)
            )
            offsets = run_offsets(row_indices, symbols)
            anchor_counts = np.diff(
                np.searchsorted(run_offsets(row_indices, symbols, positions), offsets)
            )
            starts = window_starts[offsets[:-1]]
            ends = window_starts[offsets[1:] - 1] + window_size
            digests = _compute_digests(words, starts, ends)
            symbols = symbols[offsets[:-1]].view(np.int64)
            yield _build_passage_batch(
                chunk,
                words,
                starts,
                ends,
                digest=digests,
                symbol=symbols,
                anchors=anchor_counts,
            )

    return docs.select(*row_key(), "text").mapInArrow(
        find_spans, f"{_PASSAGE_SCHEMA}, symbol long, anchors long"
    )


def _extract_windows(
    docs: DataFrame, representatives: DataFrame, window_size: int
) -> DataFrame:
    """Return the distinct windows in each chunk's representative spans, with their occurrence count in ``copies``.

    Windows already known to be duplicates within their chunk are also returned as merged ranges with a null digest.
    """

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            words = Words.of(chunk["text"])
            span_starts, ends = _flatten_ranges(chunk["examples"], words)
            window_counts = ends - span_starts - window_size + 1
            starts = expand_ranges(span_starts, window_counts)
            digests = _compute_digests(
                words, starts, starts + window_size
            ).dictionary_encode()
            codes = digests.indices.to_numpy()
            weights = chunk["examples"].flatten().field("copies").to_numpy()
            copies = np.bincount(codes, np.repeat(weights, window_counts)).astype(
                np.int64
            )
            positions = np.empty(len(copies), np.int64)
            positions[codes] = starts
            yield _build_passage_batch(
                chunk,
                words,
                positions,
                positions + window_size,
                digest=digests.dictionary,
                copies=copies,
            )

            duplicate_starts = starts[copies[codes] > 1]
            starts, ends = _merge_ranges(
                duplicate_starts, duplicate_starts + window_size
            )
            null_digests = pa.nulls(len(starts), pa.large_binary())
            yield _build_passage_batch(
                chunk,
                words,
                starts,
                ends,
                digest=null_digests,
                copies=np.zeros(len(starts), np.int64),
            )

    spans_by_row = representatives.groupBy(*ROW_KEY).agg(
        collect_list(struct("start", "end", "copies")).alias("examples")
    )
    texts = join_by_key(docs, spans_by_row, "inner").select(
        *ROW_KEY, "row.text", "examples"
    )
    return texts.mapInArrow(hash_windows, f"{_PASSAGE_SCHEMA}, copies long")


def _skew_semi_join(passages: DataFrame, filter_keys: DataFrame, key: str) -> DataFrame:
    """Left semi join ``passages`` to ``filter_keys`` on a key that may be heavily skewed.

    AQE only splits skewed partitions if both sides come directly from a shuffle, so ``filter_keys`` is staged first.
    """
    return passages.join(
        stage(filter_keys.select(key), f"wanted-{key}s"), key, "left_semi"
    )


def _find_duplicate_keys(passages: DataFrame, key: str, weight_col: str) -> DataFrame:
    return (
        passages.groupBy(key).agg(F.sum(weight_col).alias("total")).filter("total > 1")
    )


def repeated_ranges(docs: DataFrame, window_size: int = WINDOW_WORDS) -> DataFrame:
    """Return the row key, ``start`` and ``end`` of word ranges covering all duplicate windows. Ranges may overlap."""
    if window_size < 1:
        raise ValueError("A window needs at least one word")
    docs = select_id_and_text(docs)
    spans = stage(_find_anchor_spans(docs, window_size), "stretches")
    candidates = stage(
        _skew_semi_join(
            spans, _find_duplicate_keys(spans, "symbol", "anchors"), "symbol"
        ),
        "shared-stretches",
    )

    distinct_spans = candidates.groupBy("digest").agg(
        count("*").alias("copies"),
        F.min(struct(*_PASSAGE_KEY, "symbol", "anchors")).alias("example"),
    )
    distinct_spans = stage(
        distinct_spans.select("digest", "copies", "example.*"), "wordings"
    )
    duplicate_spans = _skew_semi_join(
        candidates, distinct_spans.filter("copies > 1"), "digest"
    ).select(*_PASSAGE_KEY)

    symbols = distinct_spans.groupBy("symbol").agg(
        F.sum("anchors").alias("anchors"), F.min("copies").alias("copies")
    )
    representatives = _skew_semi_join(
        distinct_spans, symbols.filter("anchors > 1 AND copies = 1"), "symbol"
    )
    windows = stage(_extract_windows(docs, representatives, window_size), "windows")
    duplicate_digests = _find_duplicate_keys(
        windows.filter("digest IS NOT NULL"), "digest", "copies"
    )
    across_chunks = _skew_semi_join(
        windows.filter("copies = 1"), duplicate_digests, "digest"
    ).select(*_PASSAGE_KEY)
    within_chunks = windows.filter("digest IS NULL").select(*_PASSAGE_KEY)
    return stage(
        duplicate_spans.union(across_chunks).union(within_chunks), "repeated-ranges"
    )


def _remove_word_ranges(texts: pa.Array, ranges: pa.Array) -> list:
    """Remove word ranges and their trailing whitespace. Return the texts and their total and removed word counts."""
    words, (data, offsets) = Words.of(texts), flatten_bytes(texts)
    starts, ends = _merge_ranges(*_flatten_ranges(ranges, words))
    row_indices = np.searchsorted(words.offsets, starts, "right") - 1
    start_bytes = words.starts[starts]
    end_bytes = np.minimum(
        np.append(words.starts, len(data))[ends], offsets[row_indices + 1]
    )
    lengths = np.diff(
        np.column_stack([start_bytes, end_bytes]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)

    def sum_by_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, values, len(texts)).astype(np.int64)

    cleaned = binary_array(
        data[keep_mask],
        offsets - lengths_to_offsets(sum_by_text(end_bytes - start_bytes)),
    )
    cleaned = pc.if_else(texts.is_valid(), cleaned, None).view(pa.large_string())
    return [cleaned, np.diff(words.offsets), sum_by_text(ends - starts)]


def remove_duplicate_substrings(
    docs: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every sequence of ``window_size`` words that occurs more than once, within or across documents.

    Returns, per input row, ``row`` (a struct of all columns, with ``text`` cleaned), ``n_words`` and ``n_removed``.
    All occurrences are removed, and duplicates are detected on the original input. Each word is removed with its
    trailing whitespace; other formatting is preserved. Null texts and texts shorter than a window are unchanged.
    A duplicate row counts as another occurrence. Null and duplicate ids get no special handling. Empty input
    produces no rows.
    """
    ranges_by_row = (
        repeated_ranges(docs, window_size)
        .groupBy(*ROW_KEY)
        .agg(collect_set(struct("start", "end")).alias("cuts"))
    )
    annotated = join_by_key(docs, ranges_by_row, "left").select(
        col("row").withField("text", lit("")).alias("row"),
        col("row.text").cast("string").alias("text"),
        "cuts",
    )
    schema = StructType(
        [
            annotated.schema["row"],
            *StructType.fromDDL("text string, n_words long, n_removed long"),
        ]
    )

    def remove_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            yield pa.record_batch(
                [chunk["row"], *_remove_word_ranges(chunk["text"], chunk["cuts"])],
                names=schema.names,
            )

    deduplicated = annotated.mapInArrow(remove_ranges, schema)
    return deduplicated.select(
        col("row").withField("text", col("text")).alias("row"), "n_words", "n_removed"
    )
