"""Express byte-pair encoding (BPE) as a constraint on adjacent pieces, so that a Viterbi search can reproduce it.

Two pieces are *compatible* if running BPE on their concatenation yields the same two pieces. Of all segmentations of
a word, the BPE segmentation is the only one in which every adjacent pair is compatible (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023).
"""

from collections.abc import Iterator

import numpy as np

from lurewatch.llm.arrays import lengths_to_offsets
from lurewatch.llm.piece_model import NORMAL, PieceModel

NO_MERGE_SCORE = -np.inf


def _merge_steps(
    text: str, scores: dict[str, float]
) -> Iterator[tuple[list[str], float]]:
    """Yield (symbols, score) before each merge, then the final symbols with ``NO_MERGE_SCORE``. Leftmost wins ties."""
    symbols, score = list(text), 0.0
    while score > NO_MERGE_SCORE:
        pair_scores = [
            scores.get(left + right, NO_MERGE_SCORE)
            for left, right in zip(symbols, symbols[1:])
        ] + [NO_MERGE_SCORE]
        best_idx = pair_scores.index(score := max(pair_scores))
        yield symbols, score
        symbols = [
            *symbols[:best_idx],
            "".join(symbols[best_idx : best_idx + 2]),
            *symbols[best_idx + 2 :],
        ]


class MergeHistories:
    """BPE merge history of each reachable piece: the outermost symbols and the next merge score at every step."""

    def __init__(self, model: PieceModel):
        ids = model.ids_of(NORMAL)
        self._scores = {
            piece: model.scores[piece_id] for piece, piece_id in ids.items()
        }
        self._size, self.reachable = len(model.pieces), {}
        steps = []
        step_counts = np.zeros(self._size, np.int64)
        for piece, piece_id in ids.items():
            history = list(_merge_steps(piece, self._scores))
            if len(history) == len(piece):
                self.reachable[piece], step_counts[piece_id] = piece_id, len(history)
                steps += [
                    (ids[symbols[0]], ids[symbols[-1]], score)
                    for symbols, score in history
                ]
        self._first_step = lengths_to_offsets(step_counts)
        self._leftmost, self._rightmost, self._next_score = map(np.array, zip(*steps))

        splits = (
            (piece[:i], piece[i:], piece) for piece in ids for i in range(1, len(piece))
        )
        merges = sorted(
            (ids[a] * self._size + ids[b], self._scores[ab])
            for a, b, ab in splits
            if a in ids and b in ids
        )
        self._join_keys, self._join_scores = map(
            np.array, zip(*merges, (self._size**2, NO_MERGE_SCORE))
        )

    def is_compatible(self, left: str, right: str) -> bool:
        *_, (symbols, _) = _merge_steps(left + right, self._scores)
        return symbols == [left, right]

    def compatible(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Vectorised ``is_compatible`` on piece ids: replay both histories and fail if a cross-boundary merge wins."""
        pairs, inverse = np.unique(
            left_ids * self._size + right_ids, return_inverse=True
        )
        left = self._first_step[pairs // self._size]
        right = self._first_step[pairs % self._size]
        pending = np.arange(len(pairs))
        results = np.ones(len(pairs), bool)
        while pending.size:
            keys = self._rightmost[left] * self._size + self._leftmost[right]
            indices = np.searchsorted(self._join_keys, keys)
            boundary_score = np.where(
                self._join_keys[indices] == keys,
                self._join_scores[indices],
                NO_MERGE_SCORE,
            )
            left_score = self._next_score[left]
            right_score = self._next_score[right]
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            results[pending[crosses_boundary]] = False
            active = ~crosses_boundary & (
                np.maximum(left_score, right_score) > NO_MERGE_SCORE
            )
            advance_left = left_score >= right_score
            pending = pending[active]
            left = (left + advance_left)[active]
            right = (right + ~advance_left)[active]
        return results[inverse]
