"""Distributed solvers for sparse linear systems, with one DataFrame row per unknown.

A system is two DataFrames: `unknowns`, with a `node` key of any type, and `weights`, with one
`(node, source, weight)` row per dependency between unknowns. Matrix-vector multiplication is a join
and an aggregation, so neither the matrix nor a vector has to fit on one machine. Both solvers use
a bound on the true error as their stopping criterion and raise if they cannot reach it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.operators.skew import (
    SALT_COLUMN,
    find_hot_keys,
    fits_broadcast_threshold,
    materialize_if_large,
)
from ticketloom.session import get_shuffle_partitions
from ticketloom.sources.scratch import IterationCheckpointer, Scratch

_STEPS_PER_PASS = 5


class NotConvergedError(RuntimeError):
    """Raised when a solver does not converge within its iteration limit."""


def solve_fixed_point(
    unknowns: DataFrame, weights: DataFrame, tolerance: float, max_steps: int = 10_000
) -> DataFrame:
    """Solve `value = base + sum(weight * value of source)` within a relative `tolerance`.

    `unknowns` has `(node, base)` rows with positive bases. Weights must be non-negative, with a
    spectral radius below 1. Each step adds a smaller increment (`gain`); once the increments decay
    at a common rate, the rest are extrapolated as a geometric series. The largest ratio of a
    node's residual to its base bounds the relative error of every value.
    """
    checkpointer = IterationCheckpointer()
    base_terms = materialize_if_large(unknowns).selectExpr(
        "node", "base", "base AS value"
    )
    gain = F.col("gain")
    last_gain = F.col("last_gain")
    with _Matrix(weights) as matrix:
        state = _sum_by_node(
            base_terms.withColumn("last_gain", F.col("base")),
            matrix.terms(base_terms.withColumnRenamed("base", "gain")),
        )
        rate = 0.0
        for _ in range(0, max_steps, _STEPS_PER_PASS):
            for _ in range(_STEPS_PER_PASS):
                state = _sum_by_node(base_terms, matrix.terms(state.drop("base")))
            # The bound holds for any rate, so test the previous pass's rate during this pass.
            residual = F.abs(gain - rate * last_gain) / (1 - rate)
            state = checkpointer.advance(
                state,
                inexact=F.count_if(residual > tolerance * F.col("base")),
                rate=F.try_divide(F.sum(gain), F.sum(last_gain)),
            )
            if not checkpointer.totals["inexact"]:
                extrapolated = F.col("value") + gain * rate / (1 - rate)
                return state.select("node", extrapolated.alias("value"))
            rate = (
                checkpointer.totals["rate"]
                if 0 < (checkpointer.totals["rate"] or 0) < 1
                else 0.0
            )
    raise NotConvergedError(f"values still grow after {max_steps} steps")


def solve_conjugate_gradient(
    unknowns: DataFrame, weights: DataFrame, max_residual: float, max_steps: int = 1_000
) -> DataFrame:
    """Solve `diagonal * value + sum(weight * value of source) = target` by conjugate gradient.

    `unknowns` has `(node, diagonal, target)` rows, and the system must be positive definite. Uses
    Jacobi preconditioning and the Chronopoulos-Gear variant, which needs one matrix-vector product
    and one reduction per step. Stops when the residual's L2 norm is at most `max_residual`.
    """
    checkpointer = IterationCheckpointer()
    # The `heading` column is the search direction p, `pull` is A * p, and `image` is A * z, where
    # A is the matrix and z is the preconditioned residual.
    state = unknowns.selectExpr(
        "node",
        "diagonal",
        "0D AS value",
        "target AS residual",
        "0D AS heading",
        "0D AS pull",
    )
    residual, a_z = F.col("residual"), F.col("image")
    z = residual / F.col("diagonal")
    dot_products = {
        "energy": F.sum(residual * z),
        "curvature": F.sum(a_z * z),
        "squared_length": F.sum(residual * residual),
    }
    previous_gamma = alpha = None
    with _Matrix(weights) as matrix:
        for _ in range(max_steps):
            off_diagonal = matrix.terms(state.select("node", z.alias("image")))
            state = checkpointer.advance(
                _sum_by_node(state.withColumn("image", residual), off_diagonal),
                **dot_products,
            )
            if (checkpointer.totals["squared_length"] or 0.0) <= max_residual**2:
                return state.select("node", "value")
            gamma, delta = (
                checkpointer.totals["energy"],
                checkpointer.totals["curvature"],
            )
            beta = gamma / previous_gamma if previous_gamma else 0.0
            alpha = gamma / (delta - (beta * gamma / alpha if alpha else 0.0))
            previous_gamma = gamma
            p, a_p = z + beta * F.col("heading"), a_z + beta * F.col("pull")
            state = state.withColumns(
                {
                    "heading": p,
                    "pull": a_p,
                    "value": F.col("value") + alpha * p,
                    "residual": residual - alpha * a_p,
                }
            )
    raise NotConvergedError(
        f"the residual is still above {max_residual} after {max_steps} steps"
    )


class _Matrix:
    """A sparse weight matrix prepared for repeated multiplication within a `with` block.

    Large matrices are salted, partitioned and cached once, so each step shuffles only the vectors.
    Lost cache blocks are recomputed from the materialized copy.
    """

    def __init__(self, weights: DataFrame) -> None:
        spark = weights.sparkSession
        self._scratch = Scratch(spark, "matrix")
        materialized = self._scratch.keep(weights.select("node", "source", "weight"))
        self._hot = find_hot_keys(materialized, ["source"])
        self._key = ["source", SALT_COLUMN] if self._hot else ["source"]
        self._weights = (
            self._hot.deal(materialized, ["node"]) if self._hot else materialized
        )
        if not fits_broadcast_threshold(materialized):
            partitioned = self._weights.repartition(
                get_shuffle_partitions(spark), *self._key
            )
            self._weights = partitioned.sortWithinPartitions(*self._key).persist()

    def __enter__(self) -> "_Matrix":
        return self

    def __exit__(self, *exc_info) -> None:
        self._weights.unpersist()
        self._scratch.remove()

    def terms(self, vectors: DataFrame) -> DataFrame:
        """Return the partial products for each column of `vectors`, to be summed by `node`.

        Neither side is broadcast: Spark would decide based on compressed size, then collect and
        decompress the whole matrix on one machine in every pass.
        """
        columns = [column for column in vectors.columns if column != "node"]
        sources = vectors.withColumnRenamed("node", "source")
        salted = self._hot.repeat(sources) if self._hot else sources
        joined = self._weights.join(salted.hint("merge"), self._key)
        return joined.selectExpr(
            "node", *(f"weight * {column} AS {column}" for column in columns)
        )


def _sum_by_node(node_values: DataFrame, terms: DataFrame) -> DataFrame:
    combined = node_values.unionByName(terms, allowMissingColumns=True)
    columns = [column for column in combined.columns if column != "node"]
    return combined.groupBy("node").agg(
        *(F.expr(f"coalesce(sum({c}), 0) AS {c}") for c in columns)
    )
