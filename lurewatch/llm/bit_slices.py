"""Hamming distance search over bit-sliced fingerprints.

A *block* stores 64 fingerprints as 64 bit planes: plane p holds bit p of each fingerprint, one per *lane*. A single
bitwise operation on a plane therefore updates 64 distance counters, which are also stored as bit planes.
"""

from collections.abc import Iterator

import numpy as np

from lurewatch.llm.arrays import split_by_weight, expand_ranges

LANES = 64
_ALL_LANES = ~np.uint64(0)
_LOWER_LANE_MASKS = np.array([2**lane - 1 for lane in range(LANES + 1)], np.uint64)
_PLANES_PER_CHECK = 8
_PROBE_BATCH_SIZE = 16_384


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into an array with one row per bit plane and one column per block."""
    blocks = _unpack_bits(
        np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    ).reshape(-1, LANES, 64)
    return (
        np.packbits(blocks.transpose(2, 0, 1).ravel(), bitorder="little")
        .view("<u8")
        .reshape(64, -1)
    )


def _probe_lanes(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Probe the selected lanes of one block per query, and return the (probe, lane) pairs within ``radius``.

    The counters are biased to overflow exactly when a distance exceeds the radius, which masks out the lane.
    """
    counter_width = max(1, radius.bit_length())
    bias = 2**counter_width - 1 - radius
    counter_bits = [
        np.full(len(queries), _ALL_LANES * np.uint64(bias >> bit & 1))
        for bit in range(counter_width)
    ]
    probes = np.arange(len(queries))
    for plane in range(0, 64, 2):
        diff_a, diff_b = (
            planes[p][blocks] ^ (_ALL_LANES * (queries >> p & 1))
            for p in (plane, plane + 1)
        )
        # A carry-save adder adds two planes at once and propagates a single carry to the higher bits.
        partial_sum = counter_bits[0] ^ diff_a
        counter_bits[0], carry = partial_sum ^ diff_b, (counter_bits[0] & diff_a) | (
            partial_sum & diff_b
        )
        for bit in range(1, counter_width):
            counter_bits[bit], carry = (
                counter_bits[bit] ^ carry,
                counter_bits[bit] & carry,
            )
        lane_masks = lane_masks & ~carry
        if (plane + 2) % _PLANES_PER_CHECK == 0:
            active = np.flatnonzero(lane_masks)
            probes, queries, blocks, lane_masks, *counter_bits = (
                x[active] for x in (probes, queries, blocks, lane_masks, *counter_bits)
            )
            if not active.size:
                break
    hits, hit_lanes = np.nonzero(_unpack_bits(lane_masks))
    return probes[hits], hit_lanes


def find_pairs_within_radius(
    fingerprints: np.ndarray,
    query_rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare each query row with its ``[start, end)`` range and yield batches of index pairs within ``radius``."""
    planes = bit_planes(fingerprints)
    first_blocks = starts // LANES
    block_counts = np.where(ends > starts, (ends - 1) // LANES - first_blocks + 1, 0)
    for low, high in split_by_weight(block_counts, _PROBE_BATCH_SIZE):
        query_indices = np.repeat(np.arange(low, high), block_counts[low:high])
        blocks = expand_ranges(first_blocks[low:high], block_counts[low:high])
        start_masks, end_masks = (
            _LOWER_LANE_MASKS[np.clip(bounds[query_indices] - blocks * LANES, 0, LANES)]
            for bounds in (starts, ends)
        )
        probes, lanes = _probe_lanes(
            planes,
            fingerprints[query_rows[query_indices]],
            blocks,
            end_masks & ~start_masks,
            radius,
        )
        yield query_rows[query_indices[probes]], blocks[probes] * LANES + lanes
