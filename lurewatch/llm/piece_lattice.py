"""Segment words into pieces with a Viterbi search that is vectorised across words of the same length.

At each position, rolling hashes of the substrings ending there are looked up in the sorted piece hashes, and each
word's best-scoring match is stored as its backpointer. For a unigram model, a path's score is the sum of its piece
scores. For BPE, a path scores 0 if all adjacent pieces are compatible, and is invalid otherwise.
"""

from collections import defaultdict
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lurewatch.llm.arrays import binary_array, list_array, lengths_to_offsets
from lurewatch.llm.piece_merges import NO_MERGE_SCORE, MergeHistories
from lurewatch.llm.piece_model import NORMAL, UNKNOWN, PieceModel
from lurewatch.llm.tokens import TOKEN_ID_DTYPE

# Longer words rarely share a length, so they go through the same search one at a time.
MAX_BATCHED_LENGTH = 48

_WORD_BATCH_SIZE = 8192
_HASH_BASE = 0x9E3779B97F4A7C15
# SentencePiece scores an out-of-vocabulary character this far below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0


def _hash(text: str) -> int:
    value = 0
    for character in text:
        value = (value + ord(character) + 1) * _HASH_BASE % 2**64
    return value


class Lattice:
    def __init__(self, model: PieceModel):
        self._merges = MergeHistories(model) if model.is_bpe else None
        self._ids = self._merges.reachable if self._merges else model.ids_of(NORMAL)
        self._pieces = model.pieces
        self._spellings = pa.array(model.pieces)
        self._unknown = model.kinds.index(UNKNOWN)
        self._byte_ids = model.byte_ids()
        self._longest = max(map(len, self._ids))
        self._scores = (
            np.zeros(len(model.pieces)) if model.is_bpe else np.array(model.scores)
        )
        self._scores[self._unknown] = (
            self._scores[list(self._ids.values())].min() - _UNKNOWN_PENALTY
        )

        hash_index = sorted(
            (_hash(piece), piece_id) for piece, piece_id in self._ids.items()
        )
        self._keys = np.array([key for key, _ in hash_index], np.uint64)
        self._key_ids = np.array([i for _, i in hash_index])
        if len(np.unique(self._keys)) < len(hash_index):
            raise ValueError("Two pieces have the same hash")

    def _backpointers(self, code_points: np.ndarray) -> np.ndarray:
        """Return the last piece id on the best path to each position. ``code_points`` has shape (length, words)."""
        length, num_words = code_points.shape
        best_scores = np.zeros((length + 1, num_words))
        backpointers = np.full((length + 1, num_words), self._unknown)
        hashes = np.zeros((length, num_words), np.uint64)
        columns = np.arange(num_words)
        for end in range(1, length + 1):
            min_start = max(0, end - self._longest)
            probes = hashes[min_start:end]
            probes += code_points[end - 1] + 1
            probes *= np.uint64(_HASH_BASE)
            key_indices = np.searchsorted(self._keys[:-1], probes)
            rows, word_indices = np.nonzero(self._keys[key_indices] == probes)
            matched_ids = self._key_ids[key_indices[rows, word_indices]]
            previous_ids = backpointers[min_start + rows, word_indices]
            scores = (
                best_scores[min_start + rows, word_indices] + self._scores[matched_ids]
            )
            if self._merges:
                pair_indices = np.flatnonzero(previous_ids != self._unknown)
                scores[
                    pair_indices[
                        ~self._merges.compatible(
                            previous_ids[pair_indices], matched_ids[pair_indices]
                        )
                    ]
                ] = NO_MERGE_SCORE

            candidate_scores = np.full(probes.shape, NO_MERGE_SCORE)
            candidate_ids = np.full(probes.shape, self._unknown)
            candidate_scores[-1] = best_scores[end - 1] + self._scores[self._unknown]
            candidate_scores[rows, word_indices], candidate_ids[rows, word_indices] = (
                scores,
                matched_ids,
            )
            best_rows = candidate_scores.argmax(axis=0)
            best_scores[end], backpointers[end] = (
                candidate_scores[best_rows, columns],
                candidate_ids[best_rows, columns],
            )
        return backpointers

    def _encode_batch(self, words: tuple[str, ...]) -> list[bytes]:
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(
            len(words), -1
        )
        backpointers = self._backpointers(np.ascontiguousarray(code_points.T))
        piece_lengths = pc.utf8_length(self._spellings).to_numpy().copy()
        piece_lengths[self._unknown] = 1
        on_path = np.zeros(backpointers.shape, bool)
        on_path[-1] = True
        for end in range(len(backpointers) - 1, 0, -1):
            word_indices = np.flatnonzero(on_path[end])
            on_path[
                end - piece_lengths[backpointers[end, word_indices]], word_indices
            ] = True
        ids = backpointers[1:].T[on_path[1:].T].astype(TOKEN_ID_DTYPE)
        offsets = lengths_to_offsets(on_path[1:].sum(axis=0))
        encoded = binary_array(ids, offsets * TOKEN_ID_DTYPE.itemsize).to_numpy(
            zero_copy_only=False
        )

        # Re-encode words that do not round-trip: they either need byte fallback or hit a hash collision.
        reconstructed = pc.binary_join(
            list_array(self._spellings.take(ids), offsets), ""
        )
        for row in np.flatnonzero(pc.not_equal(reconstructed, pa.array(words))):
            encoded[row] = self.encode_word(words[row])
        return encoded.tolist()

    def encode_word(self, word: str) -> bytes:
        """Encode a single word of any length. Out-of-vocabulary characters fall back to their UTF-8 byte ids."""
        is_compatible = (
            cache(self._merges.is_compatible)
            if self._merges
            else lambda left, right: True
        )
        best_scores, backpointers = [0.0], [self._unknown]
        for end in range(1, len(word) + 1):
            candidates = []
            for start in range(max(0, end - self._longest), end):
                if (piece_id := self._ids.get(word[start:end])) is not None:
                    is_valid = backpointers[start] == self._unknown or is_compatible(
                        self._pieces[backpointers[start]], self._pieces[piece_id]
                    )
                    candidates.append(
                        (
                            (
                                best_scores[start] + self._scores.item(piece_id)
                                if is_valid
                                else NO_MERGE_SCORE
                            ),
                            -start,
                            piece_id,
                        )
                    )
            if word[end - 1] not in self._ids:
                candidates.append(
                    (
                        best_scores[-1] + self._scores.item(self._unknown),
                        -end,
                        self._unknown,
                    )
                )
            score, _, piece_id = max(candidates)
            best_scores.append(score)
            backpointers.append(piece_id)

        reversed_ids, end = [], len(word)
        while end:
            is_unknown = backpointers[end] == self._unknown
            reversed_ids += (
                [self._byte_ids[byte] for byte in word[end - 1].encode()[::-1]]
                if is_unknown
                else [backpointers[end]]
            )
            end -= 1 if is_unknown else len(self._pieces[backpointers[end]])
        return np.array(reversed_ids[::-1], TOKEN_ID_DTYPE).tobytes()

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Return the encoded ids of each word. Words must be non-empty."""
        words_by_length, encoded = defaultdict(list), {}
        for word in words:
            words_by_length[len(word)].append(word)
        for length, group in words_by_length.items():
            for batch in batched(group, _WORD_BATCH_SIZE):
                is_batched = length <= MAX_BATCHED_LENGTH
                encoded.update(
                    zip(
                        batch,
                        (
                            self._encode_batch(batch)
                            if is_batched
                            else map(self.encode_word, batch)
                        ),
                    )
                )
        return [encoded[word] for word in words]
