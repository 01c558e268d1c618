import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lurewatch.llm import recompression
from lurewatch.llm.arrays import run_offsets
from lurewatch.llm.recompression import window_anchors
from lurewatch.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    remove_duplicate_spans,
    words,
)
from tests.support import assert_rows_equal

WORD_HASHES = np.random.default_rng(0).integers(0, 2**64, 1000, np.uint64)
PHRASES = st.lists(st.integers(0, 3), min_size=1, max_size=6)


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.tuples(PHRASES, st.integers(1, 5)), max_size=15), st.integers(1, 60))
def test_anchor_depends_only_on_its_window(repetitions, window):
    sequence = WORD_HASHES[
        [word for phrase, n_repeats in repetitions for word in phrase * n_repeats]
    ]
    for offset, (anchor_hash, start) in enumerate(
        zip(*window_anchors(sequence, window))
    ):
        [isolated_hash], [isolated_start] = window_anchors(
            sequence[offset : offset + window], window
        )
        assert (anchor_hash, start) == (isolated_hash, offset + isolated_start)


def test_anchors_are_sparse_mostly_unique_and_independent_of_slice_size(monkeypatch):
    sequence = WORD_HASHES[np.random.default_rng(1).integers(0, 1000, 20_000)]
    anchor_hashes, starts = window_anchors(sequence, 35)
    n_runs = len(run_offsets(anchor_hashes)) - 1
    assert n_runs < len(sequence) / 12 and len(set(anchor_hashes)) > 0.99 * n_runs
    monkeypatch.setattr(recompression, "SLICE_WINDOWS", 777)
    np.testing.assert_equal(window_anchors(sequence, 35), (anchor_hashes, starts))


def assert_dedup_matches_reference(spark, rows: list[tuple], window: int) -> None:
    actual = remove_duplicate_substrings(documents(spark, rows), window).select(
        "row.doc_id", "row.text", "n_words", "n_removed"
    )
    expected = [
        (
            doc_id,
            text is None,
            remaining_words,
            len(words(text)),
            len(words(text)) - len(remaining_words),
        )
        for (doc_id, text), remaining_words in zip(
            rows, remove_duplicate_spans([text for _, text in rows], window)
        )
    ]
    assert_rows_equal(
        [
            (doc_id, text is None, words(text), *counts)
            for doc_id, text, *counts in actual.collect()
        ],
        expected,
    )


def test_dedup_handles_edge_cases_and_spans_near_window_length(spark, as_if_large):
    passage = words(generate_text(1, 60))
    long_text = generate_text(2, 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        " ".join(words(long_text)[65_520:65_560]),
        "tick tock " * 18,
        "ping pong " * 19,
    ]
    texts += [
        f"{generate_text(10 + n, 40)} a{n} {' '.join(words(generate_text(n // 2, 33 + n // 2)))} z{n}"
        for n in range(2, 8)
    ]
    texts += [
        f"{generate_text(100 + n, n)}\n\n{'  '.join(passage[n % 7 :])}\t{generate_text(200 + n, 40 - n)}"
        for n in range(40)
    ]
    rows = [
        *enumerate(texts),
        (500, generate_text(3, 50)),
        (500, generate_text(3, 50)),
        (500, generate_text(4, 50)),
        (None, generate_text(5, 50)),
    ]
    assert_dedup_matches_reference(spark, [*rows, (None, " ".join(passage))], 35)


@pytest.mark.parametrize("window, alphabet", [(1, 3000), (7, 4), (14, 2)])
def test_dedup_handles_random_repeats_in_small_alphabets(spark, window, alphabet):
    rng = random.Random(window)
    texts = (
        " ".join(str(rng.randrange(alphabet)) for _ in range(rng.randrange(50)))
        for _ in range(100)
    )
    assert_dedup_matches_reference(spark, list(enumerate(texts)), window)


def test_dedup_preserves_formatting_around_removed_spans(spark):
    docs = documents(
        spark,
        [(1, " Title\n\nsame old  words\nend.\n"), (2, "Other:\tsame old words ")],
    )
    deduplicated_df = remove_duplicate_substrings(docs, 3).select("row.*")
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("text"), [(" Title\n\nend.\n",), ("Other:\t",)]
    )
