"""Expected time to completion, from an absorbing Markov chain over queues and statuses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.analytics.lifecycle import seconds_to_next
from ticketloom.config import UNFINISHED_STATUSES
from ticketloom.functions.clock import HOUR
from ticketloom.operators.linear import solve_fixed_point
from ticketloom.operators.skew import skew_join
from ticketloom.operators.timeline import Timeline
from ticketloom.sources.scratch import IterationCheckpointer, materialize

# Every equation is rewritten to use this self-loop weight, regardless of the observed one. Frequent
# self-transitions then add no iterations, and cycles like open -> pending -> open do not oscillate.
_SELF_LOOP_SHARE = 0.2


def expected_hours_to_completion(
    ticket_log: DataFrame, tolerance: float = 5e-4
) -> DataFrame:
    """Compute the expected hours to reach an absorbing state, per queue and unfinished status.

    The result is null where the observed transitions do not guarantee absorption.
    """
    transitions = materialize(
        Timeline.of(ticket_log, "group_id", "status")
        .with_next("group_id", "status")
        .where(F.col("status").isin(*UNFINISHED_STATUSES) & F.col("next").isNotNull())
        .groupBy(
            F.struct("group_id", "status").alias("node"),
            F.struct("next.group_id", "next.status").alias("source"),
        )
        .agg(F.count("*").alias("taken"), F.sum(seconds_to_next()).alias("seconds"))
    )
    changes_state = F.col("node") != F.col("source")
    states = materialize(
        transitions.groupBy("node").agg(
            F.sum("taken").alias("moves"),
            F.sum(F.when(changes_state, F.col("taken"))).alias("leaving"),
            (F.sum("seconds") / HOUR).alias("hours"),
        )
    )
    nonterminal = states.selectExpr("node AS source")
    edges = skew_join(
        transitions.where(changes_state),
        nonterminal,
        ["source"],
        ["node"],
        "left_semi",
        transitions,
    )
    absorption_times = _solve_absorption_times(states, materialize(edges), tolerance)
    return states.join(absorption_times, "node", "left").selectExpr(
        "node.*", "moves", "hours / moves AS avg_move_hours", "value AS expected_hours"
    )


def _solve_absorption_times(
    states: DataFrame, edges: DataFrame, tolerance: float
) -> DataFrame:
    """Return expected hours as `(node, value)` for states that are absorbed with probability 1.

    `edges` holds the transitions between `states`, excluding self-loops.
    """
    nonterminal_counts = edges.groupBy("node").agg(F.sum("taken").alias("taken"))
    exit_states = states.join(nonterminal_counts, "node", "left").where(
        "coalesce(taken, 0) < leaving"
    )
    never_absorbed = states.join(
        _find_states_reaching(exit_states, edges), "node", "left_anti"
    )
    solvable = materialize(
        states.join(_find_states_reaching(never_absorbed, edges), "node", "left_anti")
    )

    scale = (1 - _SELF_LOOP_SHARE) / F.col("leaving")
    weights = edges.join(solvable, "node").select(
        "node", "source", F.col("taken") * scale
    )
    self_loops = solvable.select("node", "node", F.lit(_SELF_LOOP_SHARE))
    unknowns = solvable.select("node", (F.col("hours") * scale).alias("base"))
    return solve_fixed_point(
        unknowns, weights.union(self_loops).toDF("node", "source", "weight"), tolerance
    )


def _find_states_reaching(targets: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the target states and every state with a path to one of them."""
    checkpointer = IterationCheckpointer()
    visited = checkpointer.advance(targets.select("node"))
    previous_count = 0
    while checkpointer.totals["rows"] > previous_count:
        previous_count = checkpointer.totals["rows"]
        predecessors = skew_join(
            edges, visited.toDF("source"), ["source"], ["node"], "left_semi"
        )
        visited = checkpointer.advance(
            visited.union(predecessors.select("node")).distinct()
        )
    return visited
