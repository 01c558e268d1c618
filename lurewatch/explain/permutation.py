"""How much accuracy a model loses when one feature's values are shuffled between rows."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from lurewatch.functions.numeric import SEED, deterministic_uniform
from lurewatch.models.portable import Model
from lurewatch.operators.batches import apply_to_groups, select_matrix, to_matrix
from lurewatch.operators.bounded import create_local_df

BLOCK_ROWS = 5_000


def _count_accuracy_drops(
    model: Model, matrix: np.ndarray, labels: np.ndarray, donors: np.ndarray
) -> tuple[int, np.ndarray]:
    """A block's right predictions, and per feature how many are lost over all shuffles in ``donors``.

    A row is scored once for each distinct value that it is given, and not at all for its own.
    """

    def hits(inputs: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return ((model.probability(inputs) > 0.5) == labels[rows]).astype(int)

    everyone = np.arange(len(labels))
    before = hits(matrix, everyone)
    lost = np.zeros(len(matrix), int)
    for feature in model.used:
        values, own = np.unique(matrix[feature], return_inverse=True)
        given = own[donors]
        changes, times = np.unique(
            (given * len(labels) + everyone)[given != own], return_counts=True
        )
        value, rows = np.divmod(changes, len(labels))
        inputs = matrix.take(rows, axis=1)
        inputs[feature] = values[value]
        lost[feature] = times @ (before[rows] - hits(inputs, rows))
    return before.sum(), lost


def permutation_importances(
    model: Model, rows: DataFrame, key: str, repeats: int = 10, seed: int = SEED
) -> DataFrame:
    """(feature, base_accuracy, importance): the mean loss of accuracy on ``label`` over ``repeats`` shuffles.

    The rows are dealt at random into blocks, and each shuffle passes values around a random cycle within
    the block. Every other row of the table is then equally likely to be a row's donor, yet all features
    and repeats together cost a single exchange of the table.
    """
    width = len(model.features)
    n_blocks = math.ceil(rows.count() / BLOCK_ROWS)

    def shuffle_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("_draw", "ascending"), (key, "ascending")])
        random = np.random.default_rng([seed, block["_block"][0].as_py()])
        donors = np.empty((repeats, block.num_rows), int)
        for donor in donors:
            cycle = random.permutation(block.num_rows)
            donor[cycle] = np.roll(cycle, 1)
        n_hits, lost = _count_accuracy_drops(
            model, to_matrix(block, width), block["label"].to_numpy(), donors
        )
        columns = np.broadcast_arrays(np.arange(width), block.num_rows, n_hits, lost)
        return pa.table(
            list(np.array(columns)), names=["position", "n", "hits", "lost"]
        )

    dealt = select_matrix(rows, model.features, [key, "label"]).withColumn(
        "_draw", deterministic_uniform(key, seed)
    )
    blocks = dealt.withColumn("_block", (col("_draw") * n_blocks).cast("int"))
    totals = (
        apply_to_groups(
            blocks,
            ["_block"],
            shuffle_block,
            "position bigint, n bigint, hits bigint, lost bigint",
        )
        .groupBy("position")
        .agg(
            expr("sum(hits) / sum(n) AS base_accuracy"),
            expr(f"sum(lost) / sum(n) / {repeats} AS importance"),
        )
    )
    names = create_local_df(
        rows.sparkSession, enumerate(model.features), "position bigint, feature string"
    )
    return names.join(broadcast(totals), "position", "left").drop("position")
