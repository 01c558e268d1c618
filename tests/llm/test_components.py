from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lurewatch.llm.components import connected_components
from lurewatch.llm.tiles import map_tiles
from tests.llm.support import find_connected_components
from tests.support import assert_rows_equal, make_df


@pytest.mark.parametrize("links_per_task", [25, 10_000])
def test_connected_components_on_path_star_and_random_graphs(
    spark, many_tasks, links_per_task
):
    rng = np.random.default_rng(0)
    path = rng.permutation(60).tolist()
    edges = [*zip(path, path[1:]), *((199, leaf) for leaf in range(140, 199))]
    edges += [
        *map(tuple, rng.integers(60, 140, (50, 2)).tolist()),
        (7, 7),
        (None, 3),
        edges[0],
    ]
    components = find_connected_components(
        200, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    actual = connected_components(
        make_df(spark, 8, a=[a for a, _ in edges], b=[b for _, b in edges]),
        links_per_task,
    )
    assert_rows_equal(
        actual,
        [
            (node, min(component))
            for node, component in enumerate(components)
            if node != min(component)
        ],
    )


def test_map_tiles_covers_each_pair_once_with_bounded_tile_size(spark, as_if_large):
    buckets = [0] * 150 + [1] * 9 + [2, 3, 3]

    def list_pairs(tiles):
        nodes = tiles.rows["node"].to_pylist()
        for left, right in tiles:
            pairs = [sorted((nodes[a], nodes[b])) for a in left for b in right if a < b]
            yield pa.record_batch(
                {"pair": pairs, "size": [len({*left, *right})] * len(pairs)}
            )

    members = make_df(spark, bucket=buckets, node=range(len(buckets)))
    actual = map_tiles(
        members, list_pairs, "pair array<long>, size long", block_rows=10
    ).collect()
    expected = [
        (a, b)
        for a, b in combinations(range(len(buckets)), 2)
        if buckets[a] == buckets[b]
    ]
    assert Counter(tuple(row.pair) for row in actual) == Counter(expected)
    assert max(row.size for row in actual) < 40
