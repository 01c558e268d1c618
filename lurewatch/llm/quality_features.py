"""Document features that distinguish prose from spam, all caps, lists and repetition in any space-delimited script."""

import string

import numpy as np
import pyarrow as pa

from lurewatch.llm.arrays import flatten_bytes, parent_indices
from lurewatch.llm.texts import Words

_PROSE_MARKS = ".,;:'\"()-"
_BYTE_KINDS = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "prose_marks": _PROSE_MARKS,
    "symbols": "".join(sorted(set(string.punctuation) - set(_PROSE_MARKS))),
    "line_breaks": "\n",
}
_WORD_KINDS = ("short_words", "long_words", "symbol_words", "doubled_words")
FEATURES = (
    *_BYTE_KINDS,
    *_WORD_KINDS,
    "commonest_word",
    "repeated_triples",
    "word_variety",
)

_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 24
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _counts_per_text(
    rows: np.ndarray, codes: np.ndarray, code_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and count of each distinct (row, code) pair."""
    packed_keys, counts = np.unique(rows << code_bits | codes, return_counts=True)
    return packed_keys >> code_bits, counts


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word counts per text and a matrix with one row per feature. Features lie in [0, 1] for any text length."""
    (data, offsets), words = flatten_bytes(texts), Words.of(texts)
    n_bytes = np.diff(offsets)
    n_words = np.diff(words.offsets)
    byte_to_kind = np.zeros(256, np.uint8)
    for kind, chars in enumerate(_BYTE_KINDS.values(), 1):
        byte_to_kind[list(chars.encode())] = kind
    kinds = byte_to_kind[data]
    byte_counts = [
        np.diff(np.searchsorted(np.flatnonzero(kinds == k + 1), offsets))
        for k in range(len(_BYTE_KINDS))
    ]

    def count_by_row(rows: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(rows, weights, len(texts))

    rows, (_, codes) = parent_indices(words.offsets), words.coded()
    word_rows, word_counts = _counts_per_text(rows, codes, 32)
    max_word_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_repeats, word_rows, word_counts - 1)

    codes_u64 = codes.astype(np.uint64)
    is_trigram = rows[:-2] == rows[2:]
    trigram_hashes = (
        (codes_u64[:-2] * _HASH_MULTIPLIER + codes_u64[1:-1]) * _HASH_MULTIPLIER
        + codes_u64[2:]
    ) * _HASH_MULTIPLIER >> 20
    trigram_rows, trigram_counts = _counts_per_text(
        rows[2:][is_trigram], trigram_hashes[is_trigram].astype(np.int64), 44
    )

    is_short = words.lengths <= _SHORT_WORD_BYTES
    is_long = words.lengths >= _LONG_WORD_BYTES
    ends_in_symbol = kinds[words.starts + words.lengths - 1] == 1 + list(
        _BYTE_KINDS
    ).index("symbols")
    repeats_previous = (np.diff(codes, prepend=-1) == 0) & (
        np.diff(rows, prepend=-1) == 0
    )
    counts = [
        count_by_row(rows[mask])
        for mask in (is_short, is_long, ends_in_symbol, repeats_previous)
    ]
    counts += [max_word_repeats, count_by_row(trigram_rows, trigram_counts - 1)]
    lexical_diversity = np.log(count_by_row(word_rows) + 2) / np.log(n_words + 2)
    return n_words, np.vstack(
        [
            byte_counts / np.maximum(n_bytes, 1),
            counts / np.maximum(n_words, 1),
            lexical_diversity,
        ]
    )
