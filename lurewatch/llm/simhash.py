"""Detect near-duplicate texts by the Hamming distance between 64-bit SimHash fingerprints (Charikar 2002).

Fingerprints are deduplicated first, so a group of exact duplicates costs one row. The distinct ones are bucketed such
that any two within the radius share a bucket (Manku et al. 2007), and buckets are searched by bit-sliced comparison.
Each task emits only a spanning forest of its links, which preserves connectivity.
"""

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    struct,
    xxhash64,
)

from lurewatch.llm.arrays import expand_ranges
from lurewatch.llm.bit_slices import LANES, find_pairs_within_radius
from lurewatch.llm.components import (
    LINK_SCHEMA,
    salted_left_join,
    connected_components,
    build_star_forest,
)
from lurewatch.llm.rows import ROW_KEY, join_by_key, row_key, anti_join_by_key
from lurewatch.llm.staging import stage
from lurewatch.llm.texts import select_id_and_text, map_texts
from lurewatch.llm.tiles import Tiles, map_tiles

SHINGLE_WORDS = 3
RADIUS = 3
BLOCK_ROWS = 2048

_SEED = 42
_MAX_TABLES = 64
# Matches about 256 KiB of text, extended to the end of a word.
_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


def _shingles(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield all shingles of a text in chunks, so that memory use does not grow with text length."""
    words, is_short = [], True
    for chunk in _CHUNK_PATTERN.finditer(text):
        words = words[max(0, len(words) - size + 1) :] + chunk[0].lower().split()
        is_short &= len(words) < size
        yield map(b" ".join, zip(*(words[start:] for start in range(size))))
    if is_short and words:
        yield iter([b" ".join(words)])


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return ``doc_id``, the row key and the SimHash ``fingerprint`` (a long) for every row.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces; a shorter text forms a
    single shingle. A bit is set if it is set in the XXH64 hash of more than half the shingles, counting duplicates.
    Ties give 0, so null and blank texts have the fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        encoded_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return [
            np.frombuffer(
                b"".join(_fingerprint(text, shingle_words) for text in encoded_texts),
                np.int64,
            )
        ]

    return map_texts(
        select_id_and_text(docs).select("*", *row_key()),
        compute_fingerprints,
        "fingerprint long",
    )


def bucket_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` are equal under at least one mask.

    The bits are split into bands, and each mask omits ``radius`` of them. More bands give more and wider masks;
    bands are added until ``n_fingerprints`` fingerprints average about ``LANES`` per bucket.
    """
    masks = []
    for n_bands in range(radius + 1, 65):
        bands = [
            sum(1 << bit for bit in range(first_bit, 64, n_bands))
            for first_bit in range(n_bands)
        ]
        candidate_masks = [
            sum(subset) for subset in combinations(bands, n_bands - radius)
        ]
        if len(candidate_masks) > _MAX_TABLES:
            break
        masks = candidate_masks
        if n_fingerprints >> min(mask.bit_count() for mask in masks) <= LANES:
            break
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_links(distinct_hashes: DataFrame, radius: int, block_rows: int) -> DataFrame:
    def compare_tiles(tiles: Tiles) -> Iterator[pa.RecordBatch]:
        nodes = tiles.rows["node"].to_numpy()
        hashes = tiles.rows["fingerprint"].to_numpy().view(np.uint64)
        sizes = tiles.left[:, 1] - tiles.left[:, 0]
        rows, (starts, ends) = (
            expand_ranges(tiles.left[:, 0], sizes),
            np.repeat(tiles.right, sizes, axis=0).T,
        )
        for left, right in find_pairs_within_radius(
            hashes, rows, np.maximum(starts, rows + 1), ends, radius
        ):
            yield pa.record_batch(
                list(build_star_forest(nodes[left], nodes[right])),
                names=["node", "parent"],
            )

    masks = [
        lit(mask).cast("long") for mask in bucket_masks(distinct_hashes.count(), radius)
    ]
    buckets = array(
        *(xxhash64(mask, col("fingerprint").bitwiseAND(mask)) for mask in masks)
    )
    return map_tiles(
        distinct_hashes.withColumn("bucket", explode(buckets)),
        compare_tiles,
        LINK_SCHEMA,
        block_rows,
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the ``fingerprints`` columns plus ``component_id`` and ``group_key`` for every row of ``docs``.

    Rows are linked if their fingerprints differ in at most ``radius`` bits, and ``component_id`` is the smallest
    ``doc_id`` in a row's connected component. Null and blank texts are linked like any other. Duplicate rows are all
    returned. Ids do not create links: rows with null or duplicate ids are matched by text, and a group with only null
    ids has a null ``component_id``. ``group_key``, the group's smallest fingerprint, still identifies such groups.
    Other columns are ignored, and empty input returns no rows.
    """
    if not 0 <= radius < 64 or shingle_words < 1:
        raise ValueError(
            "The radius must lie between 0 and 63, and a shingle needs at least one word"
        )
    doc_hashes = stage(fingerprints(docs, shingle_words), "fingerprints")
    distinct_hashes = stage(
        doc_hashes.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "distinct-fingerprints",
    )
    nodes = distinct_hashes.withColumn("node", col("fingerprint"))
    roots = connected_components(
        _find_links(nodes.drop("first_id"), radius, block_rows)
    ).toDF("fingerprint", "group_key")

    grouped = distinct_hashes.join(roots, "fingerprint", "left")
    grouped = stage(
        grouped.withColumn("group_key", coalesce("group_key", "fingerprint")),
        "fingerprint-groups",
    )
    component_ids = grouped.groupBy("group_key").agg(
        F.min("first_id").alias("component_id")
    )
    hash_components = salted_left_join(
        grouped.drop("first_id"), component_ids, ["group_key"], "fingerprint"
    )
    doc_components = salted_left_join(
        doc_hashes, hash_components, ["fingerprint"], "key_id"
    )
    return doc_components.select(
        "doc_id", "fingerprint", "component_id", "group_key", *ROW_KEY
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group from ``find_near_duplicate_groups``.

    All columns are preserved. Null ids sort last. Ties between rows with the same id and text are broken arbitrarily.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, radius)
    members = groups.groupBy(
        "group_key", isnull("doc_id").alias("lacks_id"), *ROW_KEY
    ).agg(count("*").alias("rows"))
    members = stage(members, "group-members")
    representatives = members.groupBy("group_key").agg(
        F.min(struct("lacks_id", *ROW_KEY, "rows")).alias("first")
    )
    representatives = stage(representatives.select("first.*"), "group-firsts")
    unique_docs = anti_join_by_key(
        docs, members.join(representatives.filter("rows = 1"), ROW_KEY, "left_anti")
    )
    duplicate_keys = representatives.filter("rows > 1").select(*ROW_KEY)
    if duplicate_keys.isEmpty():
        return unique_docs
    deduplicated = join_by_key(docs, duplicate_keys, "left_semi").dropDuplicates(
        ROW_KEY
    )
    return unique_docs.union(deduplicated.select("row.*"))
