"""Build a bin-packing plan from a length histogram using linear grouping (Fernandez de la Vega and Lueker 1981).

1. Sort the large pieces into equal-sized groups and round each up to the maximum length in its group.
2. Solve the configuration LP for these few sizes and round the sequence counts down.
3. Replace the rounded sizes with the actual pieces, which frees some capacity.
4. Pack the small pieces, and the few large ones left over from step 2, using best-fit decreasing.

Sequences that hold the same lengths are handled together as one *batch*. The plan's size and cost therefore depend
only on the capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from lurewatch.llm.cutting_stock import solve_cutting_stock

GROUPS = 512
# Candidate thresholds, as fractions of the capacity, above which a piece counts as large. A lower one sends more pieces
# to the configuration LP, which finds combinations that best fit misses, but also wastes more space on rounding.
LARGE_SHARES = (1 / 3, 1 / 4, 1 / 5)

_TARGET_FILL_RATIO = 0.999


class Batch(NamedTuple):
    """``count`` sequences with the same remaining capacity (``room``) and ``contents``, as (length, copies) pairs."""

    room: int
    count: int
    contents: tuple[tuple[int, int], ...]

    def filled(self, count: int, length: int, copies: int) -> "Batch":
        return Batch(
            self.room - length * copies, count, (*self.contents, (length, copies))
        )


class Slot(NamedTuple):
    """Maps pieces of one ``length`` ranked in ``[first_rank, end_rank)`` to consecutive sequences, ``copies`` each."""

    length: int
    first_rank: int
    end_rank: int
    copies: int
    first_sequence: int
    first_offset: int


def linear_groups(
    counts: Mapping[int, int], num_groups: int
) -> dict[int, deque[list[int]]]:
    """Map each rounded size to the [length, count] pairs it represents, longest first."""
    per_group = -(-sum(counts.values()) // num_groups)
    groups = {}
    remaining = 0
    rounded_size = 0
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            if not remaining:
                remaining, rounded_size = per_group, length
            num_assigned = min(count, remaining)
            groups.setdefault(rounded_size, deque()).append([length, num_assigned])
            count = count - num_assigned
            remaining = remaining - num_assigned
    return groups


def _take(queue: deque[list[int]], num_pieces: int) -> deque[list[int]]:
    """Remove and return up to ``num_pieces`` pieces from the front of the queue."""
    taken = deque()
    while num_pieces and queue:
        count = min(num_pieces, queue[0][1])
        taken.append([queue[0][0], count])
        num_pieces, queue[0][1] = num_pieces - count, queue[0][1] - count
        if not queue[0][1]:
            queue.popleft()
    return taken


def _pack_large_pieces(
    large_counts: Mapping[int, int], capacity: int, num_groups: int
) -> Iterator[Batch]:
    """Pack the large pieces (steps 1 to 3), starting a new batch whenever a configuration's actual lengths change."""
    groups = linear_groups(large_counts, num_groups)
    sizes = np.array(sorted(groups))
    demand = np.array(
        [sum(count for _, count in groups[size]) for size in sizes], float
    )
    for configuration, num_sequences in zip(
        *solve_cutting_stock(sizes, demand, capacity)
    ):
        queues = [
            _take(groups[size], int(num_sequences + 1e-6))
            for size in np.repeat(sizes, configuration)[::-1]
        ]
        while all(queues):
            count, lengths = min(queue[0][1] for queue in queues), [
                queue[0][0] for queue in queues
            ]
            yield Batch(capacity - sum(lengths), count, tuple(Counter(lengths).items()))
            for queue in queues:
                _take(queue, count)


def _best_fit(batches: list[Batch], length: int, count: int, capacity: int) -> None:
    """Assign each piece to the fullest sequence that fits it. Updates ``batches`` in place and keeps it sorted."""
    while count:
        index = bisect_left(batches, (length,))
        is_new = index == len(batches)
        batch = Batch(capacity, count, ()) if is_new else batches.pop(index)
        copies = min(batch.room // length, count)
        num_sequences = min(batch.count, count // copies)
        insort(batches, batch.filled(num_sequences, length, copies))
        if num_sequences < batch.count and not is_new:
            insort(batches, batch._replace(count=batch.count - num_sequences))
        count -= num_sequences * copies


def _build_plan(
    counts: Mapping[int, int], capacity: int, num_groups: int, large_threshold: float
) -> list[Batch]:
    large_counts = {
        length: count
        for length, count in counts.items()
        if large_threshold * capacity < length < capacity
    }
    batches = (
        sorted(_pack_large_pieces(large_counts, capacity, num_groups))
        if large_counts
        else []
    )
    unassigned = Counter(counts)
    for batch in batches:
        unassigned.subtract(
            {length: copies * batch.count for length, copies in batch.contents}
        )
    for length, count in sorted(unassigned.items(), reverse=True):
        _best_fit(batches, length, count, capacity)
    return batches


def plan_batches(
    counts: Mapping[int, int],
    capacity: int,
    num_groups: int = GROUPS,
    large_thresholds: Sequence[float] = LARGE_SHARES,
) -> list[Batch]:
    """Pack ``counts[length]`` pieces of each length.

    Tries each threshold and returns the plan with the fewest sequences, stopping early once a plan is nearly full.
    """
    num_tokens = sum(length * count for length, count in counts.items())
    plans = {}
    for large_threshold in large_thresholds:
        batches = _build_plan(counts, capacity, num_groups, large_threshold)
        plans.setdefault(sum(batch.count for batch in batches), batches)
        if (min(plans) - 1) * capacity * _TARGET_FILL_RATIO < num_tokens:
            break
    return plans[min(plans)]


def plan_slots(batches: list[Batch]) -> Iterator[Slot]:
    """Assign sequence ids and per-length rank ranges to the contents of each batch."""
    next_rank, sequence_id = Counter(), 0
    for batch in batches:
        offset = 0
        for length, copies in batch.contents:
            yield Slot(
                length,
                next_rank[length],
                next_rank[length] + copies * batch.count,
                copies,
                sequence_id,
                offset,
            )
            next_rank[length] += copies * batch.count
            offset += copies * length
        sequence_id += batch.count
