"""Validate sketches, sampling and iterative algorithms against exact results."""

from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.awkward_helpdesk import write_edge_case_helpdesk
from tests.builders import ticket, write_helpdesk
from tests.helpers import LARGE_DATA_CONF, QueryResults, rows_of, run_sql, settings
from ticketloom.analytics.agents import review_sample
from ticketloom.models.completion import expected_hours_to_completion
from ticketloom.plans import inputs
from ticketloom.plans.catalog import all_sql_statements

ESTIMATES = (
    "adjusted_resolution_speed",
    "handoff_rank",
    "expected_hours_to_completion",
    "approx_active_requesters",
    "approx_duration_percentiles",
    "review_sample",
)


@pytest.fixture(scope="module", params=["stored", "awkward"])
def results(request, spark, data_dir, tmp_path_factory):
    """Return query results for the stored dataset, or the edge-case dataset with skew handling."""
    if request.param == "stored":
        return QueryResults(spark, f"{data_dir}/sf0.1", ESTIMATES)
    input_dir = write_edge_case_helpdesk(tmp_path_factory.mktemp("estimates"), seed=4)
    with settings(spark, LARGE_DATA_CONF):
        return QueryResults(spark, input_dir, ESTIMATES)


def test_approx_active_requesters_are_close_to_exact_counts(results):
    expected = results.exact(
        """SELECT group_id, midnight::DATE, count(*),
            count(DISTINCT requester_id) FILTER (midnight::DATE - created_at::DATE < 7),
            count(DISTINCT requester_id)
        FROM facts JOIN generate_series(DATE '2023-10-02', DATE '2024-01-31', INTERVAL 1 DAY)
            days(midnight) ON midnight::DATE - created_at::DATE BETWEEN 0 AND 27
        WHERE requester_id IS NOT NULL GROUP BY 1, 2""",
    )
    actual = {row[:2]: row[2:] for row in results.rows("approx_active_requesters")}
    assert len(actual) == len(expected)
    for group_id, day, ticket_count, *requester_counts in expected:
        assert actual[group_id, day][0] == ticket_count
        assert list(actual[group_id, day][1:]) == pytest.approx(
            requester_counts, rel=0.05
        )


def test_approx_percentiles_are_within_one_percent_rank_error(results):
    expected = results.exact(
        """SELECT group_id, duration, week_start, list(amount / 60 ORDER BY amount)
        FROM (
            SELECT group_id, date_trunc('week', solved_at)::DATE AS week_start,
                unnest(['reply', 'full_resolution']) AS duration,
                unnest([reply_minutes, full_resolution_minutes]) AS amount
            FROM done WHERE solved_at IS NOT NULL
        )
        WHERE amount IS NOT NULL GROUP BY group_id, duration, ROLLUP (week_start)""",
    )
    actual = {r[:3]: r[3:] for r in results.rows("approx_duration_percentiles")}
    assert len(actual) == len(expected)
    for *key, values in expected:
        count, *estimates = actual[tuple(key)]
        assert count == len(values) and estimates == sorted(estimates)
        for percent, estimate in zip((50, 90, 99), estimates, strict=True):
            low, high = (
                values[(count * p + 99) // 100 - 1] for p in (percent - 1, percent + 1)
            )
            assert low <= estimate <= high


def test_handoff_rank_matches_exact_pagerank(results):
    _, edges = run_sql(results.folder, all_sql_statements()["agent_handoffs"])
    agents = sorted({agent for edge in edges for agent in edge[:2]})
    adjacency = np.zeros((len(agents), len(agents)))
    for from_id, to_id, _, _, handoffs, _ in edges:
        adjacency[agents.index(from_id), agents.index(to_id)] = handoffs
    transition_matrix = np.where(adjacency.sum(axis=1, keepdims=True) > 0, adjacency, 1)
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected_scores = np.linalg.solve(
        np.eye(len(agents)) - 0.85 * transition_matrix.T,
        np.full(len(agents), 0.15 / len(agents)),
    )

    actual = np.array(sorted(results.rows("handoff_rank")))
    assert (
        actual[:, :3].T == [agents, adjacency.sum(axis=0), adjacency.sum(axis=1)]
    ).all()
    assert actual[:, 3] == pytest.approx(expected_scores, rel=1e-3)
    assert actual[:, 3].sum() == pytest.approx(1)


def test_adjusted_speed_matches_exact_ridge_regression(results):
    tickets = results.exact(
        """SELECT assignee_id, group_id, organization_id, ln(1 + full_resolution_minutes / 60)
        FROM done WHERE assignee_id IS NOT NULL AND full_resolution_minutes >= 0""",
    )
    index = {}
    features = [
        [index.setdefault(e, len(index)) for e in enumerate(row[:3])] for row in tickets
    ]
    centred_targets = np.array([row[3] for row in tickets])
    centred_targets -= centred_targets.mean()
    gram_matrix = np.zeros((len(index), len(index)))
    target_sums = np.zeros(len(index))
    for feature_indices, target in zip(features, centred_targets, strict=True):
        gram_matrix[np.ix_(feature_indices, feature_indices)] += 1
        target_sums[feature_indices] += target
    coefficients = np.linalg.solve(gram_matrix + 10 * np.eye(len(index)), target_sums)

    actual = results.rows("adjusted_resolution_speed")
    assert sorted(row.assignee_id for row in actual) == sorted(
        {row[0] for row in tickets}
    )
    for row in actual:
        agent_index = index[0, row.assignee_id]
        assert row.tickets == gram_matrix[agent_index, agent_index]
        assert row.raw_factor == pytest.approx(
            np.exp(target_sums[agent_index] / row.tickets)
        )
        assert row.adjusted_factor == pytest.approx(
            np.exp(coefficients[agent_index]), rel=0.01
        )


def test_expected_hours_match_exact_markov_chain_solution(spark, results):
    transitions = results.exact(
        """SELECT (group_id, status), lead((group_id, status)) OVER ticket,
            epoch(lead(updated_at) OVER ticket - updated_at) / 3600 AS elapsed
        FROM timeline WINDOW ticket AS (PARTITION BY ticket_id ORDER BY updated_at)
        QUALIFY status IN ('new', 'open', 'pending', 'hold') AND elapsed IS NOT NULL""",
    )
    counts = Counter(state for state, _, _ in transitions)
    index = {state: i for i, state in enumerate(counts)}
    transition_matrix = np.zeros((len(index), len(index)))
    mean_hours = np.zeros(len(index))
    for state, next_state, elapsed in transitions:
        mean_hours[index[state]] += elapsed / counts[state]
        if next_state in index:
            transition_matrix[index[state], index[next_state]] += 1 / counts[state]
    solution = np.linalg.solve(np.eye(len(index)) - transition_matrix, mean_hours)

    actual = {r[:2]: r[2:] for r in results.rows("expected_hours_to_completion")}
    assert actual.keys() == index.keys()
    precise = expected_hours_to_completion(
        inputs.read_ticket_log(spark, results.folder), tolerance=1e-6
    )
    precise = {row[:2]: row[2:] for row in precise.collect()}
    for state, i in index.items():
        assert precise[state] == pytest.approx(
            (counts[state], mean_hours[i], solution[i])
        )
        assert actual[state][:2] == pytest.approx(precise[state][:2])
        assert actual[state][2] == pytest.approx(solution[i], rel=5e-4)


def test_expected_hours_are_null_when_completion_is_not_guaranteed(spark, tmp_path):
    histories = [
        [(None, "new"), (None, "open"), (None, "open"), (None, "solved")],
        [(2, "new"), (2, "open"), (2, "pending"), (2, "open")],
        [(2, "new"), (2, "solved")],
    ]
    versions = [
        ticket(
            ticket_id,
            datetime(2024, 1, 1) + timedelta(hours=hour),
            status,
            group_id=group_id,
        )
        for ticket_id, history in enumerate(histories)
        for hour, (group_id, status) in enumerate(history)
    ]
    log = inputs.read_ticket_log(spark, write_helpdesk(tmp_path, tickets=versions))
    rows = expected_hours_to_completion(log).collect()
    unbounded = dict.fromkeys([(2, "new"), (2, "open"), (2, "pending")])
    finite = {
        (None, "new"): pytest.approx(3, rel=1e-3),
        (None, "open"): pytest.approx(2, rel=1e-3),
    }
    assert {row[:2]: row.expected_hours for row in rows} == finite | unbounded


def test_expected_hours_converge_on_cycle_with_low_exit_probability(spark, tmp_path):
    versions = [
        ticket(1, datetime(2024, 1, 1) + timedelta(hours=hour), status)
        for hour, status in enumerate(["open", "pending"] * 500 + ["solved"])
    ]
    log = inputs.read_ticket_log(spark, write_helpdesk(tmp_path, tickets=versions))
    actual = {
        row.status: row.expected_hours
        for row in expected_hours_to_completion(log).collect()
    }
    assert actual == pytest.approx({"open": 1000, "pending": 999}, rel=1e-3)


def test_review_sample_has_up_to_three_distinct_eligible_tickets_per_agent(results):
    eligible = dict(
        results.exact("SELECT name, list(ticket_id) FROM week_done GROUP BY name")
    )
    eligible.pop(None, None)
    sample = results.rows("review_sample")
    expected = {
        (name, n + 1) for name, ids in eligible.items() for n in range(min(3, len(ids)))
    }
    assert {row[:2] for row in sample} == expected
    assert len({row.ticket_id for row in sample}) == len(sample) == len(expected)
    for row in sample:
        assert row.ticket_id in eligible[row.name]
        assert row.eligible_tickets == len(eligible[row.name])


def test_review_sample_is_deterministic_and_uniform(spark):
    num_agents, per_agent = 2000, 6
    tickets = spark.range(num_agents * per_agent).selectExpr(
        "id AS ticket_id",
        f"string(id DIV {per_agent}) AS name",
        "true AS completed",
        "TIMESTAMP_NTZ '2024-01-25' AS solved_at",
    )

    def collect_sample(df, seed):
        return sorted(rows_of(review_sample(df, inputs.REPORT_END, seed)))

    sample = collect_sample(tickets, 1)
    assert (
        sample
        == collect_sample(tickets.repartition(3), 1)
        != collect_sample(tickets, 2)
    )
    counts = Counter(ticket_id % per_agent for _, _, ticket_id, _ in sample)
    assert list(counts.values()) == pytest.approx(
        [num_agents * 3 / per_agent] * per_agent, rel=0.1
    )
