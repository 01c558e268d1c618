import numpy as np
import pytest
import xxhash

from lurewatch.llm.bit_slices import find_pairs_within_radius
from lurewatch.llm.simhash import (
    bucket_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    find_connected_components,
    lowercase_ascii,
    generate_text,
    words,
)
from tests.support import assert_rows_equal


def reference_fingerprint(text: str | None) -> int:
    tokens = words(lowercase_ascii(text))
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if (hashes >> bit & 1).sum() > len(hashes) / 2
    )


def reference_duplicate_groups(rows: list[tuple], radius: int) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = find_connected_components(
        len(rows),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius,
    )
    min_ids = [
        min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        for group in groups
    ]
    return [
        (doc_id, f"{fingerprint:016x}", min_id)
        for (doc_id, _), fingerprint, min_id in zip(rows, fingerprints, min_ids)
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 20])
def test_bit_sliced_comparison_matches_hamming_distance(radius):
    rng = np.random.default_rng(radius)
    flip_masks = (
        np.packbits(rng.random((200, 64)) < (radius + 0.5) / 128, axis=1)
        .view(np.uint64)
        .ravel()
    )
    fingerprints = (
        rng.integers(0, 2**64, 2, np.uint64)[rng.integers(0, 2, 200)] ^ flip_masks
    )
    rows = np.arange(200)
    starts, ends = np.sort(rng.integers(0, 201, (2, 200)), axis=0)
    actual = [
        pair
        for batch in find_pairs_within_radius(fingerprints, rows, starts, ends, radius)
        for pair in zip(*batch)
    ]
    candidate_pairs = ((a, b) for a in rows for b in range(starts[a], ends[a]))
    assert actual and actual == [
        (a, b)
        for a, b in candidate_pairs
        if np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= radius
    ]


@pytest.mark.parametrize("count, tables", [(1000, 4), (10**9, 10), (10**11, 20)])
def test_fingerprints_within_radius_share_bucket_at_any_corpus_size(count, tables):
    masks = bucket_masks(count, 3)
    rng = np.random.default_rng(0)
    differences = (
        sum(1 << bit for bit in rng.choice(64, 3, replace=False).tolist())
        for _ in range(2000)
    )
    assert len(masks) == tables and all(
        any(mask & bits == 0 for mask in masks) for bits in differences
    )


def test_near_duplicates_match_reference_on_edge_cases_chains_and_skewed_buckets(
    spark, as_if_large
):
    base_words = words(generate_text(1, 400))
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        generate_text(2, 120_000),
        *[generate_text(3, 50)] * 40,
    ]
    texts += [" ".join(base_words[shift : shift + 300]) for shift in range(0, 100, 2)]
    rows = [
        *enumerate(texts, -3),
        (5, texts[8]),
        (5, generate_text(4, 30)),
        (None, generate_text(5, 30)),
        (None, texts[-1]),
    ]
    actual = find_near_duplicate_groups(
        documents(spark, rows), radius=4, block_rows=8
    ).collect()
    assert_rows_equal(
        [(r.doc_id, f"{r.fingerprint % 2**64:016x}", r.component_id) for r in actual],
        reference_duplicate_groups(rows, 4),
    )


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    a, b, c, d = (generate_text(seed, 60) for seed in range(4))
    rows = [
        (4, a),
        (2, a.upper()),
        (None, a),
        (7, b),
        (7, b),
        (9, b),
        (None, c),
        (2, d),
        (8, None),
        (6, ""),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(2, a.upper()), (7, b), (None, c), (2, d), (6, "")],
    )
