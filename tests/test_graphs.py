"""Validate graph operators and linear solvers against brute-force results."""

import random

import numpy as np
import pytest

from tests.helpers import rows_of
from ticketloom.models.agent_scores import handoff_rank
from ticketloom.operators.graph import connected_components, find_roots
from ticketloom.operators.linear import (
    NotConvergedError,
    solve_fixed_point,
    solve_conjugate_gradient,
)
from ticketloom.sources.scratch import IterationCheckpointer


def test_find_roots_handles_long_chain_and_wide_star(spark, as_if_huge):
    chain = [(node, node - 1) for node in range(1, 300)]
    star = [(node, 1000) for node in range(1001, 1200)]
    roots = find_roots(spark.createDataFrame(chain + star, "node long, parent long"))
    expected = [(node, 0, node) for node, _ in chain] + [
        (node, 1000, 1) for node, _ in star
    ]
    assert sorted(rows_of(roots)) == expected


def test_connected_components_handles_cycles_self_loops_and_shuffled_path(spark):
    rng = random.Random(3)
    path = rng.sample(range(200), 200)
    edges = [*zip(path, path[1:], strict=False), (500, 500), (501, 502), (502, 501)]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]

    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])

    actual = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert sorted(rows_of(actual)) == sorted(
        pair for pair in labels.items() if pair[0] != pair[1]
    )


def test_fixed_point_solver_raises_on_divergence(spark):
    unknowns = spark.sql("SELECT 1 AS node, 1D AS base")
    weights = spark.sql("SELECT 1 AS node, 1 AS source, 1D AS weight")
    with pytest.raises(NotConvergedError):
        solve_fixed_point(unknowns, weights, 1e-3, max_steps=8)


def test_conjugate_gradient_solves_symmetric_system(spark):
    rows = "(0, 4D, 1D), (1, 3D, 2D), (2, 5D, 3D)"
    unknowns = spark.sql(f"FROM VALUES {rows} t(node, diagonal, target)")
    weights = spark.sql("FROM VALUES (0, 1, 2D), (1, 0, 2D) t(node, source, weight)")
    actual = [
        value
        for _, value in sorted(
            rows_of(solve_conjugate_gradient(unknowns, weights, 1e-9))
        )
    ]
    assert actual == pytest.approx(
        np.linalg.solve([[4, 2, 0], [2, 3, 0], [0, 0, 5]], [1, 2, 3])
    )
    with pytest.raises(NotConvergedError):
        solve_conjugate_gradient(unknowns, weights, 1e-9, max_steps=1)


@pytest.fixture
def explained_passes(monkeypatch):
    """Print each iteration's final physical plan after adaptive query execution."""
    original_advance = IterationCheckpointer.advance

    def explain_and_advance(checkpointer, df, **aggregates):
        df.collect()
        df.explain()
        return original_advance(checkpointer, df, **aggregates)

    monkeypatch.setattr(IterationCheckpointer, "advance", explain_and_advance)


def test_handoff_rank_avoids_broadcast_joins(spark, explained_passes, capsys):
    ring = spark.range(50).selectExpr(
        "id AS from_id", "(id + 1) % 50 AS to_id", "3L AS handoffs"
    )
    ranks = handoff_rank(ring)
    assert sorted(rows_of(ranks)) == [
        (agent, 3, 3, pytest.approx(1 / 50)) for agent in range(50)
    ]
    ranks.explain()
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans


def test_conjugate_gradient_avoids_broadcast_joins(spark, explained_passes, capsys):
    unknowns = spark.range(50).selectExpr(
        "id AS node", "3D AS diagonal", "8D AS target"
    )
    weights = spark.range(50).selectExpr(
        "id AS node", "49 - id AS source", "1D AS weight"
    )
    actual = solve_conjugate_gradient(unknowns, weights, 1e-9)
    assert sorted(rows_of(actual)) == [(node, pytest.approx(2)) for node in range(50)]
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans
