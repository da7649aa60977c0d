"""Learn Brown word classes by distributed exchange clustering (Uszkoreit and Brants, 2008).

The objective is to maximise the likelihood of a class bigram model. Each unit's neighbours are
stored in one row. In each pass, tasks find the best class for a subset of the units, holding all
other assignments fixed; then the class bigrams are recounted. Both steps are map-only, and the size
of the tables sent to and collected from the tasks depends only on the numbers of units and classes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.llm import text
from ticketloom.llm.workers import Batches, map_batches
from ticketloom.sources.scratch import Scratch

# The unit that separates texts. The class with the same id is reserved for it.
BOUNDARY = 0

_SEED = 11
MIN_GAIN = 1e-3

# A unit's neighbours are stored as packed binary records, which Spark does not deserialize.
_NEIGHBOUR_DTYPE = np.dtype([("other", "<i4"), ("follows", "?"), ("n", "<i8")])


@dataclass(frozen=True)
class Clustering:
    """The class assignment of each unit and the class-to-class transition counts."""

    classes: np.ndarray
    transitions: np.ndarray

    @property
    def log_likelihood(self) -> float:
        """The bigram log-likelihood, up to a term that does not depend on the classes."""
        return (
            _n_log_n(self.transitions).sum()
            - 2 * _n_log_n(self.transitions.sum(axis=1)).sum()
        )

    def best_move(
        self,
        unit: int,
        next_counts: np.ndarray,
        prev_counts: np.ndarray,
        self_loops: float,
    ) -> tuple[int, float]:
        """Return the class for `unit` that maximises the likelihood, and the gain from moving it.

        `next_counts` and `prev_counts` count its successors and predecessors by class, excluding
        the unit itself. `self_loops` counts how often the unit follows itself.
        """
        batched_counts = next_counts[None], prev_counts[None], np.array([self_loops])
        [best_class], [gain] = self.best_moves(self.classes[[unit]], *batched_counts)
        return int(best_class), float(gain)

    def best_moves(
        self,
        class_ids: np.ndarray,
        next_counts: np.ndarray,
        prev_counts: np.ndarray,
        self_loops: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute `best_move` for many words, one per row, given their current `class_ids`."""
        words = np.arange(len(class_ids))
        tile_reps = (len(class_ids), 1)
        gain = np.zeros(next_counts.shape)
        transitions = self.transitions
        for counts, forward, reverse in (
            (transitions.T, next_counts, prev_counts),
            (transitions, prev_counts, next_counts),
        ):
            rows, neighbour_classes = np.nonzero(forward)
            # Bigram counts of each neighbouring class with every class, excluding the word's own.
            n = forward[rows, neighbour_classes]
            cells = counts[neighbour_classes]
            is_same_class = neighbour_classes == class_ids[rows]
            cells[np.arange(len(rows)), class_ids[rows]] -= (
                n + is_same_class * self_loops[rows]
            )
            cells[is_same_class] -= reverse[rows[is_same_class]]
            unique_rows, row_starts = np.unique(rows, return_index=True)
            gain[unique_rows] += np.add.reduceat(
                _n_log_n_delta(cells, n[:, None]), row_starts
            )

        # A class's row and column share the diagonal cell, so apply both increments together.
        diagonal = np.tile(transitions.diagonal(), tile_reps)
        increments = next_counts + prev_counts + self_loops[:, None]
        diagonal[words, class_ids] -= increments[words, class_ids]
        nonzero = np.nonzero(increments)
        gain[nonzero] += _n_log_n_delta(diagonal[nonzero], increments[nonzero])
        gain[nonzero] -= _n_log_n_delta(
            diagonal[nonzero], next_counts[nonzero]
        ) + _n_log_n_delta(diagonal[nonzero], prev_counts[nonzero])

        class_totals = np.tile(transitions.sum(axis=1), tile_reps)
        occurrences = next_counts.sum(axis=1) + self_loops
        class_totals[words, class_ids] -= occurrences
        gain -= 2 * _n_log_n_delta(class_totals, occurrences[:, None])
        gain[:, BOUNDARY] = -np.inf
        return gain.argmax(axis=1), gain.max(axis=1) - gain[words, class_ids]


def cluster(
    bigrams: DataFrame, num_units: int, num_classes: int, num_passes: int
) -> Clustering:
    """Cluster the units of `(first, second, n)` bigrams into `num_classes` plus a boundary class.

    Simultaneous moves can cancel out each other's gains. If so, the lower-gain half of the moves
    is repeatedly discarded until the likelihood improves, which is guaranteed for a single move.
    """
    stack_expr = (
        "stack(2, first, second, true, second, first, false) AS (unit, other, follows)"
    )
    neighbours = (
        bigrams.selectExpr(stack_expr, "n")
        .repartition("unit")
        .groupBy("unit")
        .agg(F.collect_list(F.struct("other", "follows", "n")).alias("neighbours"))
    )
    initial_classes = np.random.default_rng(_SEED).integers(
        1, num_classes + 1, num_units
    )
    initial_classes[BOUNDARY] = BOUNDARY
    with Scratch(bigrams.sparkSession, "clustering") as scratch:
        neighbours = scratch.keep(
            map_batches(neighbours, _pack_neighbours, "unit int, neighbours binary")
        )
        current = _count_transitions(neighbours, initial_classes, num_classes + 1)
        for pass_index in range(num_passes):
            is_eligible = (F.pmod(F.xxhash64("unit"), 2) == pass_index % 2) & (
                F.col("unit") != BOUNDARY
            )
            moves = _find_moves(neighbours.where(is_eligible), current)
            while len(moves):
                new_classes = current.classes.copy()
                new_classes[moves["unit"].to_numpy()] = moves["best"].to_numpy()
                proposed = _count_transitions(neighbours, new_classes, num_classes + 1)
                if proposed.log_likelihood > current.log_likelihood:
                    current = proposed
                    break
                moves = moves.slice(0, len(moves) // 2)
    return current


def _count_transitions(
    neighbours: DataFrame, classes: np.ndarray, num_classes: int
) -> Clustering:
    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(num_classes * num_classes)
        for batch in batches:
            rows, neighbour_ids, follows, n = _unpack_neighbours(batch)
            flat_indices = (
                classes[batch["unit"]][rows] * num_classes + classes[neighbour_ids]
            )
            counts += np.bincount(flat_indices, n * follows, num_classes * num_classes)
        yield pa.record_batch({"counts": [counts]})

    partial_counts = map_batches(
        neighbours, count_partition, "counts array<double>"
    ).toArrow()["counts"]
    return Clustering(
        classes,
        pc.list_flatten(partial_counts)
        .to_numpy()
        .reshape(-1, num_classes, num_classes)
        .sum(0),
    )


def _find_moves(neighbours: DataFrame, clustering: Clustering) -> pa.Table:
    """Return `(unit, best, gain)` for moves that improve the likelihood, by descending gain."""
    num_classes = len(clustering.transitions)

    def evaluate_moves(batches: Batches) -> Batches:
        for batch in batches:
            units = np.asarray(batch["unit"])
            rows, neighbour_ids, follows, n = _unpack_neighbours(batch)
            is_self_loop = neighbour_ids == units[rows]
            flat_indices = (2 * rows + follows) * num_classes + clustering.classes[
                neighbour_ids
            ]
            counts = np.bincount(
                flat_indices, n * ~is_self_loop, 2 * num_classes * len(units)
            ).reshape(-1, 2, num_classes)
            self_loops = np.bincount(rows, n * (is_self_loop & follows), len(units))
            best_moves = map(
                clustering.best_move, units, counts[:, 1], counts[:, 0], self_loops
            )
            yield pa.record_batch(
                [units, *zip(*best_moves, strict=True)], ["unit", "best", "gain"]
            )

    moves = map_batches(neighbours, evaluate_moves, "unit int, best long, gain double")
    improving_moves = moves.where(F.col("gain") > MIN_GAIN).toArrow()
    return improving_moves.sort_by([("gain", "descending"), ("unit", "ascending")])


def _pack_neighbours(batches: Batches) -> Batches:
    for batch in batches:
        neighbour_lists = batch["neighbours"]
        records = np.rec.fromarrays(
            list(map(np.asarray, neighbour_lists.flatten().flatten())), _NEIGHBOUR_DTYPE
        )
        offsets = (
            text.lengths_to_offsets(pc.list_value_length(neighbour_lists))
            * _NEIGHBOUR_DTYPE.itemsize
        )
        packed = text.unflatten_bytes(
            np.frombuffer(records.tobytes(), np.uint8), offsets
        )
        yield pa.record_batch(
            {"unit": batch["unit"], "neighbours": packed.cast(pa.binary())}
        )


def _unpack_neighbours(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return parallel arrays of row index, neighbour id, whether it follows the unit, and count."""
    data, offsets = text.flatten_bytes(batch["neighbours"])
    records = data.view(_NEIGHBOUR_DTYPE)
    rows = text.owners(offsets // _NEIGHBOUR_DTYPE.itemsize)
    return rows, records["other"], records["follows"], records["n"]


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _n_log_n_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _n_log_n(counts + increments) - _n_log_n(counts)
