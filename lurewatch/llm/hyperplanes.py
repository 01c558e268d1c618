"""Random-hyperplane LSH (Charikar 2002): a hyperplane separates two vectors with probability angle / pi."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

SKETCH_BITS = 256

_VECTORS_PER_BUCKET = 256
_MAX_TABLES = 256


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow and underflow when squaring. Preserves cosine similarity."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


@dataclass(frozen=True)
class Hyperplanes:
    """Random hyperplanes for ``tables`` hash tables of ``bits`` bits each, plus extra ones for per-vector sketches."""

    width: int
    bits: int
    tables: int
    sketch_radius: int
    seed: int

    @classmethod
    def sized_for(
        cls,
        num_vectors: int,
        width: int,
        min_cosine: float,
        miss_rate: float,
        seed: int,
    ) -> "Hyperplanes":
        """Choose enough bits to keep buckets small for ``num_vectors`` vectors, and enough tables to preserve recall.

        A pair exactly at ``min_cosine`` shares no bucket, or has a sketch Hamming distance above ``sketch_radius``,
        with probability at most ``miss_rate``. More similar pairs are missed far less often.
        """
        p_differ = max(math.acos(min_cosine) / math.pi, 1e-9)

        def count_required_tables(bits: int) -> int:
            return math.ceil(
                math.log(miss_rate / 2) / math.log1p(-((1 - p_differ) ** bits))
            )

        bits = max(1, math.ceil(math.log2(max(num_vectors, 1) / _VECTORS_PER_BUCKET)))
        while bits > 1 and count_required_tables(bits) > _MAX_TABLES:
            bits -= 1
        distance_pmf = [
            math.comb(SKETCH_BITS, d)
            * p_differ**d
            * (1 - p_differ) ** (SKETCH_BITS - d)
            for d in range(SKETCH_BITS)
        ]
        return cls(
            width,
            bits,
            count_required_tables(bits),
            int(np.searchsorted(np.cumsum(distance_pmf), 1 - miss_rate / 2)),
            seed,
        )

    @cached_property
    def _normals(self) -> np.ndarray:
        shape = (self.width, SKETCH_BITS + self.tables * self.bits)
        return np.rint(np.random.default_rng(self.seed).standard_normal(shape) * 2**10)

    def _signs(self, vectors: np.ndarray, plane_slice: slice) -> np.ndarray:
        """Return whether each vector lies on the positive side of each selected hyperplane.

        Rounding to integers makes the dot products exact, so all tasks get the same signs in any summation order.
        """
        return (
            np.rint(rescale_vectors(vectors) * 2**20) @ self._normals[:, plane_slice]
            > 0
        )

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's sketch as a row of packed bits."""
        return np.packbits(self._signs(vectors, slice(SKETCH_BITS)), axis=1)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each table. The bits above ``bits`` hold the table index."""
        signs = self._signs(vectors, slice(SKETCH_BITS, None)).reshape(
            len(vectors), self.tables, self.bits
        )
        return signs @ (1 << np.arange(self.bits)) + (
            np.arange(self.tables) << self.bits
        )
