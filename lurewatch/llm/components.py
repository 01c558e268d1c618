"""Distributed connected components for graphs whose edges may not fit on one machine.

Alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) turn
every component into a star around its smallest node. Between rounds, each task contracts the edges in its partition,
which eliminates most rounds. No step increases the edge count, and each reads a table staged in the shared directory.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lurewatch.llm.staging import stage
from lurewatch.operators.lookups import LookupTable

LINK_SCHEMA = "node long, parent long"
LINKS_PER_TASK = 500_000


def build_star_forest(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest with an edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = parent != np.arange(len(nodes))
    return nodes[is_child], nodes[parent[is_child]]


def _contract_links(edges_df: DataFrame, links_per_task: int) -> DataFrame:
    def contract(buffered: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(buffered).columns
        )
        return pa.record_batch(
            list(build_star_forest(*endpoints)), names=["node", "parent"]
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            buffered.append(batch)
            if sum(map(len, buffered)) > 2 * links_per_task:
                yield contract(buffered)
                buffered = []
        if buffered:
            yield contract(buffered)

    return edges_df.coalesce(
        max(1, math.ceil(edges_df.count() / links_per_task))
    ).mapInArrow(contract_partition, LINK_SCHEMA)


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node is either a leaf with exactly one parent or a root."""
    endpoints_df = edges_df.selectExpr(
        "inline(array(struct(node, 1 AS up), struct(parent AS node, 0 AS up)))"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.sum("up").alias("parents"), count("*").alias("links")
    )
    return degrees_df.filter("parents > 0 AND links > 1").count() == 0


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], salt_col: str
) -> DataFrame:
    """Left join a lookup table with one row per node or group, salting hot keys. The table is never broadcast."""
    return LookupTable(lookup_df, join_keys, may_broadcast=False).attach(
        df, col(salt_col)
    )


def _with_min_parent(
    edges_df: DataFrame, endpoint_col: str, salt_col: str
) -> DataFrame:
    """Add ``lowest``: the smallest parent of the node in ``endpoint_col``, or null if it has none."""
    min_parents_df = edges_df.groupBy(col("node").alias(endpoint_col)).agg(
        F.min("parent").alias("lowest")
    )
    return salted_left_join(edges_df, min_parents_df, [endpoint_col], salt_col)


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's children to its smallest parent."""
    joined_df = _with_min_parent(edges_df, "parent", "node")
    return joined_df.selectExpr("node", "coalesce(lowest, parent) AS parent").distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and reconnect its other parents to that one."""
    joined_df = _with_min_parent(edges_df, "node", "parent")
    return joined_df.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def connected_components(
    edges_df: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each non-root ``node`` with its ``component_id``, the smallest node in its component.

    ``edges_df`` must have two long columns. Direction, duplicates, self-loops and edges with a null endpoint are ignored.
    """
    edges_df = stage(edges_df.toDF("node", "parent").filter("node != parent"), "links")
    while True:
        edges_df = stage(_contract_links(edges_df, links_per_task), "links")
        if _is_star_forest(edges_df):
            return edges_df.withColumnRenamed("parent", "component_id")
        edges_df = stage(_small_star(stage(_large_star(edges_df), "links")), "links")
