import zlib
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lurewatch.llm.cutting_stock import solve_cutting_stock
from lurewatch.llm.packing import pack_pieces
from lurewatch.llm.packing_plan import linear_groups, plan_batches
from tests.support import assert_rows_equal, make_df, to_pandas

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000'.1aé漢😀",
    "'s",
    "'ll",
    "word",
    "  ",
    "<|endoftext|>",
]


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect_left(remaining_capacities, length)
        insort(
            remaining_capacities,
            (
                remaining_capacities.pop(bin_index)
                if bin_index < len(remaining_capacities)
                else capacity
            )
            - length,
        )
    return len(remaining_capacities)


def assert_contiguous(packed: pd.DataFrame, capacity: int) -> None:
    end_offsets = packed.groupby("sequence_id").length.cumsum()
    assert (
        list(packed.offset + packed.length) == list(end_offsets)
        and end_offsets.max() <= capacity
    )


def test_linear_groups_have_equal_counts_and_round_lengths_up():
    groups = {
        size: list(members)
        for size, members in linear_groups({9: 2, 8: 2, 7: 1, 5: 4}, 3).items()
    }
    assert groups == {9: [[9, 2], [8, 1]], 8: [[8, 1], [7, 1], [5, 1]], 5: [[5, 3]]}


def test_cutting_stock_lp_solves_textbook_example():
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211.0, 395, 610, 97])
    configurations, bin_counts = solve_cutting_stock(sizes, demand, 100)
    assert (
        bin_counts.sum() == pytest.approx(452.25)
        and (configurations @ sizes <= 100).all()
    )
    np.testing.assert_allclose(bin_counts @ configurations, demand)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 9) | st.integers(1, 10**11)),
    st.integers(1, 30),
)
def test_plan_assigns_each_piece_exactly_once(length_counts, n_groups):
    assigned_counts = Counter()
    for batch in plan_batches(length_counts, 60, n_groups):
        assert batch.count > 0 and 0 <= batch.room == 60 - sum(
            length * copies for length, copies in batch.contents
        )
        for length, copies in batch.contents:
            assigned_counts[length] += copies * batch.count
    assert assigned_counts == Counter(length_counts)


def test_plan_is_near_optimal_even_when_best_fit_is_not():
    adversarial_counts = {510: 600, 270: 600, 260: 600, 230: 1200}
    n_bins = sum(batch.count for batch in plan_batches(adversarial_counts, 1000))
    assert (
        n_bins <= 905
        and best_fit_decreasing(list(Counter(adversarial_counts).elements()), 1000)
        == 1100
    )
    lengths = (
        np.random.default_rng(0).lognormal(6.4, 0.9, 200_000).astype(int) % 2048 + 1
    )
    assert (
        sum(batch.count for batch in plan_batches(Counter(lengths.tolist()), 2048))
        < 1.001 * lengths.sum() / 2048
    )


def test_packing_preserves_columns_and_rejects_oversized_pieces(spark):
    pieces = make_df(
        spark,
        doc_id=[1],
        piece=[0],
        length=[5],
        rank=["r"],
        copies=["c"],
        offset=["old"],
    )
    assert_rows_equal(pack_pieces(pieces, 5), [(1, 0, 5, "r", "c", 0, 0)])
    with pytest.raises(ValueError, match="from 1 to 4"):
        pack_pieces(pieces, 4)
