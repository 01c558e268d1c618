"""An inverted index from trigrams to documents, built and queried with built-in Spark functions.

Posting lists are bitmaps. A row (``trigram``, ``block``, ``docs``) records which of a block's 64 document ids contain
the trigram. This spreads very common trigrams across blocks and lets posting lists be intersected bitwise.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    exists,
    expr,
    get,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from lurewatch.llm.texts import select_id_and_text
from lurewatch.llm.trigram_query import Query
from lurewatch.operators.bounded import broadcast_if_small
from lurewatch.sources.storage import replace_table

# Texts are first split into overlapping chunks of this many trigrams, so no single row explodes into millions.
_TRIGRAMS_PER_CHUNK = 1024


def _block(doc_id: Column) -> Column:
    return shiftright(doc_id, 6)


def _doc_bitmask(doc_id: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), doc_id.bitwiseAND(63).cast("int")
    )


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build postings for all byte trigrams in the lower-cased texts, skipping rows with a null id or text.

    The result is lazy. Searching it directly pushes the trigram filter below the shuffle, so only matching postings
    are aggregated. Use ``write_index`` to persist the full index for later rules.
    """
    encoded = (
        select_id_and_text(docs)
        .dropna()
        .selectExpr("doc_id", "binary(lower(text)) AS bytes")
    )
    starts = f"sequence(1, greatest(length(bytes) - 2, 1), {_TRIGRAMS_PER_CHUNK})"
    chunks = encoded.selectExpr(
        "doc_id",
        f"explode_outer(transform({starts}, i -> substring(bytes, i, {_TRIGRAMS_PER_CHUNK + 2}))) AS piece",
    )
    positions = chunks.filter("length(piece) > 2").selectExpr(
        "*", "explode_outer(sequence(1, length(piece) - 2)) AS i"
    )
    trigram = expr("string(substring(piece, i, 3))")
    doc_id = col("doc_id")
    postings = positions.groupBy(
        trigram.alias("trigram"), _block(doc_id).alias("block")
    )
    return postings.agg(bit_or(_doc_bitmask(doc_id)).alias("docs"))


def write_index(docs: DataFrame, path: str) -> DataFrame:
    """Write the full index, sorted by trigram to enable data skipping in searches."""
    return replace_table(build_trigram_index(docs).orderBy("trigram", "block"), path)


def search(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return ``block`` and ``hits`` (one bitmap per query) for matching blocks. Each query must contain a trigram."""
    trigrams = sorted(set().union(*(query.trigrams() for query in queries)))

    def build_bitmap(query: Query | str) -> Column:
        if isinstance(query, str):
            return bit_or(when(col("trigram") == query, col("docs")).otherwise(0))
        return reduce(
            Column.bitwiseAND if query.needs_all else Column.bitwiseOR,
            map(build_bitmap, query.parts),
        )

    postings = index.filter(col("trigram").isin(trigrams))
    blocks = postings.groupBy("block").agg(
        array(*map(build_bitmap, queries)).cast("array<long>").alias("hits")
    )
    return blocks.filter(exists("hits", lambda bitmap: bitmap != 0))


def with_candidate_flags(
    docs: DataFrame, index: DataFrame, queries: Sequence[Query]
) -> DataFrame:
    """Return ``row`` (a struct of the document's columns) and ``is_candidate`` (one flag per query).

    Rows with a null id are not indexed, so they are candidates for every query. Their join key is a hash of the text.
    """
    doc_id = col("row.doc_id").cast("long")
    block = coalesce(_block(doc_id), xxhash64("row.text"))
    rows = docs.select(struct("*").alias("row")).withColumn("block", block)
    flags = (
        doc_id.isNull() | (get("hits", i).bitwiseAND(_doc_bitmask(doc_id)) != 0)
        for i in range(len(queries))
    )
    is_candidate = array(*(coalesce(flag, lit(False)) for flag in flags)).alias(
        "is_candidate"
    )
    return rows.join(
        broadcast_if_small(search(index, queries)), "block", "left"
    ).select("row", is_candidate)
