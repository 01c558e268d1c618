"""Exchange clustering: assign words to classes to maximise the corpus likelihood under a class bigram model.

The objective follows Brown et al. (1992), and the search for a word's best class follows Martin et al. (1998). As in
Uszkoreit and Brants (2008), words are partitioned across tasks and each step reassigns a subset of them in parallel.

The clustered items are *units* with integer ids. Unit 0 is the document boundary and is the only member of class 0.
A unit's *context* holds its neighbour counts, and its *profile* aggregates them by class. Both stay distributed as
DataFrames. Class assignments for a bounded *head* of the vocabulary are sent to every task, while those for the
*tail* are joined; the result is the same either way.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from lurewatch.llm.arrays import (
    split_by_weight,
    list_array,
    parent_indices,
    run_offsets,
)
from lurewatch.llm.sparse_counts import (
    BLOCK_SCHEMA,
    Counts,
    to_block_batches,
    map_block_sums,
    pack,
    unpack,
)
from lurewatch.llm.staging import low_footprint_conf, stage, stage_bucketed
from lurewatch.operators.bounded import collect_summary
from lurewatch.session import get_shuffle_partitions
from lurewatch.sources.storage import MAX_BUCKETS

CELL_COUNTS_SCHEMA = "cell long, n long"

_CELLS_AT_ONCE = 2**20
_TOKENS_PER_BLOCK = 2**19
# A context cell bit-packs the unit id, a flag that is set if the neighbour precedes the unit, and the neighbour id.
_UNIT_BITS = 31


@dataclass(frozen=True)
class UnitVocabulary:
    """Unit id layout: the document boundary, word groups, then words by descending frequency from ``first_word``."""

    first_word: int
    first_of_tail: int
    count: int
    tokens: int

    def __post_init__(self):
        if self.count >= 2**_UNIT_BITS:
            raise ValueError(f"Expected fewer than {2**_UNIT_BITS} units")

    @property
    def blocks(self) -> int:
        """Number of blocks the head contexts are partitioned into. Tail contexts use the same number again."""
        return self.tokens // _TOKENS_PER_BLOCK + 1

    def rank(self, unit: Column) -> Column:
        """Return the unit's 1-based rank, with single words ordered before word groups."""
        return (1 + pmod(unit - self.first_word, lit(self.count - 1))).cast("int")

    def block_of(self, cells: np.ndarray) -> np.ndarray:
        """Map cells to blocks. The rank-r word has at most 1/r of the tokens, so it is salted over 1/r of the blocks."""
        unit, _, neighbour = _unpack_cells(cells)
        n_salts = np.maximum(
            self.blocks // np.maximum(unit - self.first_word + 1, 1), 1
        )
        head_block = (
            unit + neighbour % n_salts * (self.blocks // n_salts)
        ) % self.blocks
        return np.where(
            unit < self.first_of_tail, head_block, self.blocks + unit % self.blocks
        )


@dataclass(frozen=True)
class ClassAssignments:
    head: np.ndarray  # indexed by unit id
    tail: DataFrame  # columns: ``unit`` and ``class``


def to_sparse_counts(dense_counts: np.ndarray) -> pa.RecordBatch:
    """Convert a task's flat count array to a batch of its non-zero cells."""
    cells = np.flatnonzero(dense_counts)
    return pa.record_batch({"cell": cells, "n": dense_counts[cells].astype(np.int64)})


def sum_cell_counts(counts: DataFrame, size: int) -> np.ndarray:
    """Sum the ``to_sparse_counts`` output of all tasks in Spark and collect it into a flat array of length ``size``."""
    with low_footprint_conf(counts.sparkSession):
        sums = collect_summary(counts.groupBy("cell").agg(F.sum("n").alias("n")), size)
    dense_counts = np.zeros(size)
    dense_counts[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return dense_counts


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def log_likelihood(pairs: np.ndarray) -> float:
    """Compute the class-dependent term of the corpus log-likelihood from the class bigram counts."""
    return float(_x_log_x(pairs).sum() - 2 * _x_log_x(pairs.sum(axis=1)).sum())


def find_best_class(
    pairs: np.ndarray,
    current_class: np.ndarray,
    successors: np.ndarray,
    predecessors: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Return the class with the highest likelihood gain for a unit, keeping ``current_class`` on ties.

    ``successors`` and ``predecessors`` count the other adjacent units by class, and ``self_loops`` counts how often the
    unit follows itself. If these four arguments have one row per unit, each unit is evaluated with the rest held fixed.
    """
    (current_class, self_loops), (successors, predecessors) = np.atleast_1d(
        current_class, self_loops
    ), np.atleast_2d(successors, predecessors)
    rows = np.arange(len(current_class))
    pairs = np.repeat(pairs[None], len(current_class), axis=0)
    pairs[rows, current_class] -= successors
    pairs[rows, :, current_class] -= predecessors
    pairs[rows, current_class, current_class] -= self_loops

    def x_log_x_delta(counts: np.ndarray, increment: np.ndarray) -> np.ndarray:
        return _x_log_x(counts + increment) - _x_log_x(counts)

    diagonal = pairs.diagonal(axis1=1, axis2=2)
    gains = (
        x_log_x_delta(diagonal, successors + predecessors + self_loops[:, None])
        - x_log_x_delta(diagonal, successors)
        - x_log_x_delta(diagonal, predecessors)
    )
    gains -= 2 * x_log_x_delta(
        pairs.sum(axis=2) + predecessors, (successors.sum(axis=1) + self_loops)[:, None]
    )
    for class_id in range(successors.shape[1]):
        succ_rows = np.flatnonzero(successors[:, class_id])
        pred_rows = np.flatnonzero(predecessors[:, class_id])
        gains[succ_rows] += x_log_x_delta(
            pairs[succ_rows, :, class_id], successors[succ_rows, class_id, None]
        )
        gains[pred_rows] += x_log_x_delta(
            pairs[pred_rows, class_id], predecessors[pred_rows, class_id, None]
        )
    best_class = 1 + gains[:, 1:].argmax(axis=1)
    return np.where(
        gains[rows, best_class] > gains[rows, current_class], best_class, current_class
    )


def _unpack_cells(cells: np.ndarray) -> tuple[np.ndarray, ...]:
    return (
        cells >> (_UNIT_BITS + 1),
        (cells >> _UNIT_BITS) & 1,
        cells & (2**_UNIT_BITS - 1),
    )


def count_bigrams(
    chunks: Iterable[np.ndarray], units: UnitVocabulary
) -> Iterator[pa.RecordBatch]:
    """Compute a task's partial context counts as ``BLOCK_SCHEMA`` rows.

    Each chunk holds the unit ids of complete documents, each terminated by the boundary unit. A bigram of a head unit
    and a tail unit is stored only under the tail unit, where both classes are available.
    """

    def iter_partial_counts() -> Iterator[Counts]:
        for tokens in chunks:
            cells, n = np.unique(
                np.roll(tokens, 1) << (_UNIT_BITS + 1) | tokens, return_counts=True
            )
            first, _, second = _unpack_cells(cells)
            for side, (unit, neighbour) in enumerate(
                [(first, second), (second, first)]
            ):
                mask = np.where(
                    unit == neighbour,
                    side == 0,
                    (unit >= units.first_of_tail) | (neighbour < units.first_of_tail),
                )
                yield ((2 * unit + side) << _UNIT_BITS | neighbour)[mask], n[mask]

    return to_block_batches(iter_partial_counts(), units.block_of)


def _iter_dense_batches(
    unit: np.ndarray, column: np.ndarray, n: np.ndarray, width: int, row_cost: int
) -> Iterator[tuple]:
    """Densify counts sorted by unit into (distinct unit ids, matrix) batches, budgeting ``row_cost`` cells per row."""
    offsets = run_offsets(unit)
    for start, end in split_by_weight(
        np.full(len(offsets) - 1, row_cost), _CELLS_AT_ONCE
    ):
        batch_slice = slice(offsets[start], offsets[end])
        cells = parent_indices(offsets[start : end + 1]) * width + column[batch_slice]
        yield unit[offsets[start:end]], np.bincount(
            cells, n[batch_slice], (end - start) * width
        ).reshape(-1, width)


def _profile_width(class_count: int) -> int:
    """Return the profile length: the three count arguments of ``find_best_class``, plus a tail unit's class."""
    return 2 * class_count + 2


def _partial_profile_counts(
    context: Counts, tail: pa.ListScalar, head: np.ndarray, class_count: int
) -> Iterator[Counts]:
    """Yield one context block's partial profile counts. For a tail block, ``tail`` holds its sorted units and classes.

    Each unit looks up the classes of its head neighbours. A tail unit also emits counts under its own class to the
    profiles of all its neighbours.
    """
    (unit, side, neighbour), n, width = (
        _unpack_cells(context[0]),
        context[1],
        _profile_width(class_count),
    )
    if tail.is_valid:
        unit_ids, classes = (
            field.to_numpy().astype(np.int64) for field in tail.values.flatten()
        )
        yield unit_ids * width + width - 1, classes
        neighbour_cells = (
            neighbour * width
            + (1 - side) * class_count
            + classes[np.searchsorted(unit_ids, unit)]
        )
        yield neighbour_cells[neighbour != unit], n[neighbour != unit]
        n = np.where((neighbour < len(head)) | (neighbour == unit), n, 0)
    column = np.where(
        neighbour == unit,
        width - 2,
        side * class_count + head.take(neighbour, mode="clip"),
    )
    for unit_ids, matrix in _iter_dense_batches(unit, column, n, width, width):
        rows, columns = np.nonzero(matrix)
        yield unit_ids[rows] * width + columns, matrix[rows, columns].astype(np.int64)


def _read_profiles(
    profiles: Counts, head: np.ndarray, class_count: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of ascending unit ids with ``current_class``, ``successors``, ``predecessors`` and ``self_loops``."""
    (cells, n), width = profiles, _profile_width(class_count)
    for unit_ids, matrix in _iter_dense_batches(
        *np.divmod(cells, width), n, width, class_count**2
    ):
        current_class = np.where(
            unit_ids < len(head), head.take(unit_ids, mode="clip"), matrix[:, -1]
        ).astype(np.int32)
        yield unit_ids, current_class, matrix[:, :class_count], matrix[
            :, class_count:-2
        ], matrix[:, -2]


def _build_profiles(
    contexts: DataFrame,
    units: UnitVocabulary,
    classes: ClassAssignments,
    class_count: int,
) -> tuple[DataFrame, np.ndarray]:
    """Return all profile blocks and the class bigram counts for the assignments in ``classes``."""
    head = classes.head
    width = _profile_width(class_count)
    n_profile_blocks = 4 * units.count * width // _CELLS_AT_ONCE + 1

    def compute_partial_profiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = (
            counts
            for batch in batches
            for context, tail in zip(batch["counts"], batch["tail"])
            for counts in _partial_profile_counts(
                unpack(context.as_py()), tail, head, class_count
            )
        )
        return to_block_batches(
            partial_counts, lambda cells: cells // width % n_profile_blocks
        )

    def summarise_block(_: int, sums: Counts) -> dict:
        pairs = np.zeros((class_count, class_count))
        unit_ids = np.unique(sums[0] // width)
        for _, current_class, successors, _, self_loops in _read_profiles(
            sums, head, class_count
        ):
            np.add.at(pairs, current_class, successors)
            np.add.at(pairs, (current_class, current_class), self_loops)
        array_columns = {
            "units": unit_ids,
            "pairs": to_sparse_counts(pairs.ravel()).to_struct_array(),
        }
        return {"counts": [pack(*sums)]} | {
            name: list_array(values, [0, len(values)])
            for name, values in array_columns.items()
        }

    by_block = classes.tail.groupBy(
        (units.blocks + col("unit") % units.blocks).alias("block")
    )
    tail_classes = by_block.agg(
        sort_array(collect_list(struct("unit", "class"))).alias("tail")
    )
    tail_blocks = contexts.filter(col("block") >= units.blocks).join(
        tail_classes, "block"
    )
    blocks = contexts.filter(col("block") < units.blocks).unionByName(
        tail_blocks, allowMissingColumns=True
    )
    output_schema = (
        "counts binary, units array<long>, pairs array<struct<cell: long, n: long>>"
    )
    profiles = stage(
        map_block_sums(
            blocks.mapInArrow(compute_partial_profiles, BLOCK_SCHEMA),
            summarise_block,
            output_schema,
        ),
        "word-profiles",
    )
    return profiles, sum_cell_counts(
        profiles.select(inline("pairs")), class_count**2
    ).reshape(class_count, class_count)


def _apply_class_updates(head: np.ndarray, updates: DataFrame) -> ClassAssignments:
    """Build new assignments from ``updates``, which holds the ``class`` of some head units and of every tail unit."""
    head_updates = collect_summary(updates.filter(col("unit") < len(head)), len(head))
    head = head.copy()
    head[head_updates["unit"].to_numpy()] = head_updates["class"].to_numpy()
    return ClassAssignments(
        head, updates.filter(col("unit") >= len(head)).select("unit", "class")
    )


def _init_classes(
    spark: SparkSession, units: UnitVocabulary, class_count: int
) -> ClassAssignments:
    initial_class = least(units.rank(col("unit")), lit(class_count - 1))
    classes = (
        spark.range(1, units.count).toDF("unit").withColumn("class", initial_class)
    )
    return _apply_class_updates(np.zeros(units.first_of_tail, np.int32), classes)


def _run_exchange_step(
    profiles: DataFrame,
    step_filter: Callable[[Column], Column],
    head: np.ndarray,
    pairs: np.ndarray,
) -> ClassAssignments | None:
    """Reassign the units selected by ``step_filter`` and return the new assignments, or None if nothing changed.

    All units are evaluated against the same counts, so the result does not depend on partitioning.
    """

    def reassign_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, candidates in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            for unit_ids, current_class, *counts in _read_profiles(
                unpack(block.as_py()), head, len(pairs)
            ):
                is_eligible, new_class = (
                    np.isin(unit_ids, candidates.values.to_numpy()) & (unit_ids > 0),
                    current_class.copy(),
                )
                new_class[is_eligible] = find_best_class(
                    pairs, *(field[is_eligible] for field in (current_class, *counts))
                )
                updates = pa.record_batch(
                    {
                        "unit": unit_ids,
                        "class": new_class,
                        "moved": new_class != current_class,
                    }
                )
                yield updates.filter(
                    (new_class != current_class) | (unit_ids >= len(head))
                )

    updates = profiles.select("counts", F.filter("units", step_filter).alias("movers"))
    updates = stage(
        updates.mapInArrow(reassign_units, "unit long, class int, moved boolean"),
        "word-classes",
    )
    return (
        None
        if updates.filter("moved").isEmpty()
        else _apply_class_updates(head, updates)
    )


def _make_step_filter(
    units: UnitVocabulary, step: int, n_subsets: int
) -> Callable[[Column], Column]:
    return (
        lambda unit: pmod(
            xxhash64(units.rank(unit), lit(step // n_subsets)), lit(n_subsets)
        )
        == step % n_subsets
    )


def fit_word_classes(
    bigrams: DataFrame, units: UnitVocabulary, class_count: int, steps: int
) -> ClassAssignments:
    """Fit a class for each unit from the ``count_bigrams`` output of all tasks.

    The most frequent words start in singleton classes, and all other units start in the last class. Half of the units
    are eligible for reassignment in a step. Parallel updates can conflict; a step that does not improve the likelihood
    is rolled back, and the next step uses a smaller subset. The likelihood therefore never decreases.
    """
    contexts = map_block_sums(
        bigrams,
        lambda block, sums: {"block": [block], "counts": [pack(*sums)]},
        BLOCK_SCHEMA,
    )
    # Every step joins the tail classes to the contexts, so bucket the contexts by the join key to shuffle only the classes.
    n_buckets = min(get_shuffle_partitions(bigrams.sparkSession), MAX_BUCKETS)
    contexts = stage_bucketed(contexts, "word-contexts", "block", n_buckets)
    classes = _init_classes(bigrams.sparkSession, units, class_count)
    n_subsets = 2
    profiles, pairs = _build_profiles(contexts, units, classes, class_count)
    for step in range(steps):
        if (
            new_classes := _run_exchange_step(
                profiles, _make_step_filter(units, step, n_subsets), classes.head, pairs
            )
        ) is None:
            continue
        new_profiles, new_pairs = _build_profiles(
            contexts, units, new_classes, class_count
        )
        if log_likelihood(new_pairs) > log_likelihood(pairs):
            classes = new_classes
            profiles = new_profiles
            pairs = new_pairs
            n_subsets = max(2, n_subsets // 2)
        else:
            n_subsets *= 2
    return classes
