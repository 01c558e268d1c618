"""Check that the per-task row bands for Kendall's tau use bounded memory on large tables."""

import numpy as np

from lurewatch.operators.kendall import _exact_band_edges
from lurewatch.operators.spearman import RankedFeatures
from lurewatch.sources.tables import MEASURES


def test_band_size_stays_under_16_mb_on_large_tables(spark):
    for n_rows in (1_000_000, 8_000_000):
        ranks = spark.range(n_rows).selectExpr(
            "0 AS position", "double(id) AS value", "1L AS n", "id AS below"
        )
        [edges] = _exact_band_edges(
            RankedFeatures(ranks, ["value"], ranks, n_rows, [n_rows], [0.0])
        )
        assert (
            np.diff(edges, prepend=-1, append=n_rows).max() * len(MEASURES) * 8
            < 16_000_000
        )
