"""Test that counting rows by band uses bounded memory regardless of partition size."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from lurewatch.operators.bands import count_partial_cells


def test_counts_all_rows_of_large_partition_with_bounded_memory():
    values = np.random.default_rng(0).integers(0, 100, (4, 10_000))
    batches = [pa.record_batch(list(values.astype(float)), names=list("abcd"))] * 250
    mock_df = SimpleNamespace(mapInArrow=lambda func, schema: func(iter(batches)))
    tracemalloc.start()
    cells = pa.Table.from_batches(
        count_partial_cells(mock_df, SimpleNamespace(value=[np.arange(100.0)] * 4))
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 64_000_000
    actual = (
        cells.to_pandas()
        .query("position_a == 0 and position_b == 3")
        .groupby(["x", "y"])
        .n.sum()
    )
    pairs, counts = np.unique(2 * values[[0, 3]].T + 1, axis=0, return_counts=True)
    assert actual.to_dict() == dict(
        zip(map(tuple, pairs.tolist()), (250 * counts).tolist())
    )
