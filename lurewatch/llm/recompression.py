"""Parse words into nested symbols such that identical passages get identical symbols away from their boundaries.

Recompression (Jeż, "Recompression: a simple and powerful technique for word equations", 2016) alternates two steps.
Run compression replaces each run of a symbol with a new symbol. Pair compression partitions the symbols into left and
right sets, and merges each left symbol with a right one that follows it. Symbol names and sides are content hashes,
so all tasks in a cluster agree on them at every step without exchanging a dictionary.

Each symbol records its *extent*: the range of words that were read to construct it. Wherever these words recur, the
symbol recurs. The longest symbol whose extent lies inside a window, the window's *anchor*, therefore depends only on
the window's words, and windows with different anchors are guaranteed to differ. Extents are kept well below the
window size, so that many adjacent windows share one anchor.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from lurewatch.llm.arrays import run_offsets

# Long texts are parsed in overlapping slices that fit in the CPU cache. Slicing does not change the anchors.
SLICE_WINDOWS = 2**16

# Maximum anchor extent as a fraction of the window size. Lower values give fewer anchors but more chance matches.
_EXTENT_SHARE = 0.4

# Multipliers of the SplitMix64 finaliser.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


class Symbols(NamedTuple):
    """Symbols in text order. Each covers the words [start, end) and has the extent [low, high)."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, positions: np.ndarray) -> "Symbols":
        return Symbols(*(column[positions] for column in self))

    def widen(self, positions: np.ndarray, neighbours: "Symbols") -> None:
        """Widen the extent of each symbol at ``positions`` to include that of the neighbour it depends on."""
        self.low[positions] = np.minimum(self.low[positions], neighbours.low)
        self.high[positions] = np.maximum(self.high[positions], neighbours.high)


def _hash_pair(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    mixed = first * _MIX_FIRST
    mixed = ((mixed ^ (mixed >> 31)) + second) * _MIX_SECOND
    return (mixed ^ (mixed >> 29)) * _MIX_FIRST


def _compress_runs(symbols: Symbols, words: np.ndarray) -> tuple[Symbols, np.ndarray]:
    """Merge each run into one symbol. Return the compressed sequence and the indices of the new symbols."""
    offsets = run_offsets(symbols.name)
    runs = symbols.take(offsets[:-1])
    lengths = np.diff(offsets)
    new_idx = np.flatnonzero(lengths > 1)
    repeat_idx = np.flatnonzero(symbols.name[1:] == symbols.name[:-1]) + 1
    run_idx = np.repeat(new_idx, lengths[new_idx] - 1)
    np.minimum.at(runs.low, run_idx, symbols.low[repeat_idx])
    np.maximum.at(runs.high, run_idx, symbols.high[repeat_idx])
    runs.end[new_idx] = symbols.end[offsets[new_idx + 1] - 1]
    runs.name[new_idx] = _hash_pair(
        runs.name[new_idx], lengths[new_idx].astype(np.uint64)
    )

    # One word of context usually determines a run's boundary. Otherwise it depends on the whole adjacent symbol.
    np.minimum(runs.low, runs.start - 1, out=runs.low)
    np.maximum(runs.high, runs.end + 1, out=runs.high)
    first_words = words[runs.start]
    last_words = words[runs.end - 1]
    ambiguous_left = np.flatnonzero(last_words[1:] == last_words[:-1]) + 1
    ambiguous_right = np.flatnonzero(first_words[1:] == first_words[:-1])
    runs.widen(ambiguous_left, symbols.take(offsets[ambiguous_left] - 1))
    runs.widen(ambiguous_right, symbols.take(offsets[ambiguous_right + 1]))
    return runs, new_idx


def _compress_pairs(symbols: Symbols, level: int) -> tuple[Symbols, np.ndarray]:
    """Merge each left-right pair into one symbol. Return the compressed sequence and the indices of the new symbols."""
    is_left = _hash_pair(symbols.name, level).view(np.int64) < 0
    is_pair_tail = np.zeros(len(is_left) + 1, bool)
    is_pair_tail[1:-1] = is_left[:-1] & ~is_left[1:]
    head_idx = np.flatnonzero(~is_pair_tail[:-1])
    pairs = symbols.take(head_idx)
    # Whether or not it is merged, a left symbol depends on the next symbol and a right symbol on the previous one.
    neighbour_idx = np.clip(head_idx + 2 * is_left[head_idx] - 1, 0, len(is_left) - 1)
    np.minimum(pairs.low, symbols.low[neighbour_idx], out=pairs.low)
    np.maximum(pairs.high, symbols.high[neighbour_idx], out=pairs.high)
    new_idx = np.flatnonzero(is_pair_tail[head_idx + 1])
    tail_idx = head_idx[new_idx] + 1
    pairs.end[new_idx] = symbols.end[tail_idx]
    pairs.name[new_idx] = _hash_pair(pairs.name[new_idx], symbols.name[tail_idx])
    return pairs, new_idx


def _iter_symbol_levels(words: np.ndarray, max_extent: float) -> Iterator[Symbols]:
    """Yield each level's new symbols whose extent is at most ``max_extent`` long and lies inside ``words``."""
    positions = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, positions, positions + 1, positions, positions + 1)

    def has_valid_extent(candidates: Symbols) -> np.ndarray:
        return (
            (candidates.high - candidates.low <= max_extent)
            & (candidates.low >= 0)
            & (candidates.high <= len(words))
        )

    for level in count():
        symbols, new_idx = (
            _compress_pairs(symbols, level)
            if level % 2
            else _compress_runs(symbols, words)
        )
        is_valid = has_valid_extent(symbols)
        if not is_valid.any():
            return
        if (new_idx := new_idx[is_valid[new_idx]]).size:
            yield symbols.take(new_idx)


def _slice_anchors(
    words: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    n_words = len(words)
    n_windows = len(words) - window_size + 1
    levels = list(_iter_symbol_levels(words, _EXTENT_SHARE * window_size))

    def compute_priority(symbols: Symbols) -> np.ndarray:
        """Rank symbols by greatest length, then highest hash, then earliest position."""
        rank = (symbols.end - symbols.start).astype(np.int64) << 16 | (
            symbols.name >> 48
        ).view(np.int64)
        return rank * n_words + (n_words - 1 - symbols.start)

    # Each symbol is a candidate for a range of windows. Row j holds the top priority for each range of 2**j windows.
    # A window without any candidate falls back on its first word.
    sparse_table = np.zeros((window_size.bit_length(), n_windows), np.int64)
    sparse_table[0] = n_words - 1 - np.arange(n_windows)
    for symbols in levels:
        start = np.maximum(symbols.high - window_size, 0)
        end = np.minimum(symbols.low + 1, n_windows)
        row = np.frexp(end - start)[1] - 1
        priority = compute_priority(symbols)
        np.maximum.at(sparse_table.ravel(), row * n_windows + start, priority)
        np.maximum.at(
            sparse_table.ravel(), row * n_windows + end - (1 << row), priority
        )
    for row in range(len(sparse_table) - 1, 0, -1):
        half = 1 << (row - 1)
        np.maximum(sparse_table[row - 1], sparse_table[row], out=sparse_table[row - 1])
        np.maximum(
            sparse_table[row - 1, half:],
            sparse_table[row, :-half],
            out=sparse_table[row - 1, half:],
        )

    offsets = run_offsets(sparse_table[0])
    best_priorities = sparse_table[0, offsets[:-1]]
    starts = (n_words - 1 - best_priorities % n_words).astype(np.int32)
    hashes = words[starts]
    prefix_sums = np.cumulative_sum(words, include_initial=True)
    for symbols in levels:
        nearest = symbols.take(np.searchsorted(symbols.start[:-1], starts))
        # The whole extent recurs with the window, so its words can be hashed in to make the anchor more selective.
        extent_hashes = _hash_pair(
            nearest.name, prefix_sums[nearest.high] - prefix_sums[nearest.low]
        )
        hashes = np.where(
            compute_priority(nearest) == best_priorities, extent_hashes, hashes
        )
    return np.repeat(hashes, np.diff(offsets)), np.repeat(starts, np.diff(offsets))


def window_anchors(
    words: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor's hash and start position for each sliding window over a sequence of 64-bit word hashes."""
    n_windows = max(0, len(words) - window_size + 1)
    hashes = np.empty(n_windows, np.uint64)
    starts = np.empty(n_windows, np.int32)
    for offset in range(0, n_windows, SLICE_WINDOWS):
        end = offset + SLICE_WINDOWS
        hashes[offset:end], starts[offset:end] = _slice_anchors(
            words[offset : end + window_size - 1], window_size
        )
        starts[offset:end] += offset
    return hashes, starts
