"""Evaluate models on held-out tickets and check for data leakage."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.awkward_helpdesk import write_edge_case_helpdesk
from tests.builders import ticket, write_helpdesk
from tests.helpers import QueryResults, assert_same_rows, rows_of
from ticketloom import read_logs, ticket_facts, ticket_measures
from ticketloom.functions.clock import instant
from ticketloom.models import features, forecast, predictions, token_model
from ticketloom.models.agent_scores import WORKING_PATTERN
from ticketloom.plans import inputs, models
from ticketloom.session import concurrently

# The rows each model must score, with every output column except the trailing prediction.
EXPECTED_LABEL_QUERIES = {
    "bad_rating_model": "SELECT ticket_id, happy = 0 FROM done WHERE solved_at >= '2024-01-01'",
    "queue_routing_model": "SELECT ticket_id, group_id FROM facts WHERE created_at >= '2024-01-01'",
    "resolution_time_model": """
        SELECT ticket_id, if(completed, full_resolution_minutes / 60, NULL)
        FROM measured WHERE created_at >= '2024-01-01'""",
    "bot_escalation_model": """
        SELECT v.id, bool_or(u.name IS DISTINCT FROM 'Bot')
        FROM ticket_versions v LEFT JOIN newest_users u ON u.id = v.assignee_id
        WHERE v.assignee_id IS NOT NULL AND v.id IN (SELECT ticket_id FROM facts) GROUP BY v.id
        HAVING min(v.updated_at) >= '2024-01-01'
            AND first(u.name ORDER BY v.updated_at NULLS LAST, v.seq) = 'Bot'""",
    "agent_segments": """
        SELECT name, count(*), avg(one_touch) * 100, avg(reply_minutes) / 60 AS a,
            avg(requester_wait_minutes) / 60 AS b, avg(full_resolution_minutes) / 60 AS c
        FROM done WHERE name <> 'Bot' GROUP BY name
        HAVING count(*) >= 5 AND a + b + c IS NOT NULL""",
    "ticket_volume_forecast": """
        SELECT group_id, DATE '2024-01-15' + ahead, count(*) FILTER (age = ahead)
        FROM (
            SELECT group_id, created_at::DATE - DATE '2024-01-15' AS age,
                unnest(range(14))::INTEGER AS ahead
            FROM facts WHERE group_id IS NOT NULL
        )
        GROUP BY group_id, ahead HAVING min(age) < 0""",
}


@pytest.fixture(scope="module")
def stored(spark, data_dir):
    return QueryResults(spark, f"{data_dir}/sf0.1", EXPECTED_LABEL_QUERIES)


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    return QueryResults(
        spark,
        write_edge_case_helpdesk(tmp_path_factory.mktemp("models"), seed=5),
        EXPECTED_LABEL_QUERIES,
    )


def area_under_curve(labels, scores):
    labels = labels.astype(bool)
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / num_positives / (~labels).sum()


def test_bad_rating_model_meets_auc_and_calibration_thresholds(stored):
    rated = stored.table("bad_rating_model").dropna()
    assert len(rated) >= 1000
    assert area_under_curve(rated.is_bad, rated.bad_probability) >= 0.67
    assert rated.bad_probability.mean() == pytest.approx(rated.is_bad.mean(), abs=0.05)


def test_escalation_model_meets_auc_and_calibration_thresholds(stored):
    tickets = stored.table("bot_escalation_model")
    assert len(tickets) >= 1000
    assert area_under_curve(tickets.escalated, tickets.escalation_probability) >= 0.67
    assert abs(tickets.escalation_probability.mean() - tickets.escalated.mean()) <= 0.07


def test_queue_routing_model_meets_accuracy_threshold(stored):
    tickets = stored.table("queue_routing_model").dropna()
    assert (tickets.group_id == tickets.predicted_group_id).mean() >= 0.6


def test_resolution_time_model_outperforms_median_baseline(stored):
    [(median,)] = stored.exact(
        """SELECT median(full_resolution_minutes) / 60 FROM done
        WHERE created_at < '2024-01-01' AND solved_at < '2024-01-01'""",
    )
    tickets = stored.table("resolution_time_model").dropna()

    def compute_log_mae(predicted_hours):
        return (np.log1p(tickets.actual_hours) - np.log1p(predicted_hours)).abs().mean()

    assert compute_log_mae(tickets.predicted_hours) <= 0.98 * compute_log_mae(median)


def test_forecast_outperforms_four_week_mean_baseline(stored):
    means = stored.exact(
        """SELECT group_id, count(*) / 28 FROM facts
        WHERE created_at::DATE BETWEEN '2023-12-18' AND '2024-01-14' GROUP BY group_id""",
    )
    rows = stored.rows("ticket_volume_forecast")
    error = sum(abs(row.actual_tickets - row.forecast_tickets) for row in rows)
    assert error <= 0.9 * sum(
        abs(row.actual_tickets - dict(means)[row.group_id]) for row in rows
    )


def test_agent_segments_have_low_inertia_and_match_nearest_centroid(stored):
    agents = stored.table("agent_segments")
    raw_features = agents[list(WORKING_PATTERN)]
    scaled = (raw_features - raw_features.mean()) / raw_features.std(ddof=0)
    centroids = scaled.groupby(agents.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    sq_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (sq_distances.argmin(axis=1) == agents.segment).mean() >= 0.95
    assert (
        sq_distances[agents.index, agents.segment].sum()
        <= 0.45 * (scaled.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize("name", EXPECTED_LABEL_QUERIES)
def test_all_edge_case_rows_have_finite_predictions(awkward, name):
    rows = awkward.rows(name)
    assert rows
    assert_same_rows(
        [row[:-1] for row in rows], awkward.exact(EXPECTED_LABEL_QUERIES[name])
    )
    assert all(0 <= row[-1] < np.inf for row in rows)


def test_ratings_after_cutoff_do_not_leak_into_model(spark, awkward, tmp_path):
    facts = inputs.load_measured_facts(spark, awkward.folder)
    is_holdout = F.col("solved_at") >= instant(models.TRAINING_END)
    perturbed = facts.withColumn(
        "score", F.when(is_holdout, "bad").otherwise(F.col("score"))
    )
    baseline, actual = (
        predictions.bad_rating_model(df, models.TRAINING_END, str(tmp_path)).drop(
            "is_bad"
        )
        for df in (facts, perturbed)
    )
    assert_same_rows(rows_of(baseline), rows_of(actual))


def test_future_tickets_do_not_leak_into_forecast(spark, data_dir):
    tickets = inputs.tickets(spark, f"{data_dir}/sf0.01")
    history = tickets.where(F.col("created_at").cast("date") < models.FORECAST_START)
    actual, expected = (
        forecast.ticket_volume_forecast(df, models.FORECAST_START).drop(
            "actual_tickets"
        )
        for df in (tickets, history)
    )
    assert_same_rows(rows_of(actual), rows_of(expected))


def test_old_observations_still_affect_forecast(spark, tmp_path):
    def run_forecast(spike_size):
        days = [*range(200), *[10] * spike_size]
        timestamps = [datetime(2023, 1, 1) + timedelta(day) for day in days]
        rows = [
            ticket(n, ts, "new", group_id=1, created_at=ts)
            for n, ts in enumerate(timestamps)
        ]
        tickets = inputs.tickets(
            spark, write_helpdesk(tmp_path / str(spike_size), tickets=rows)
        )
        forecast_df = forecast.ticket_volume_forecast(
            tickets, date(2023, 1, 1) + timedelta(200)
        )
        return [row.forecast_tickets for row in forecast_df.collect()]

    assert run_forecast(0) == pytest.approx([1] * 14)
    assert run_forecast(20) != pytest.approx([1] * 14, abs=0.01)


def test_magnitude_adds_one_token_per_doubling(spark):
    amounts = spark.sql(
        "SELECT explode(array(NULL, -1, 0, 3, pow(2, 20), pow(2, 40))) AS x"
    )
    assert rows_of(amounts.select(F.size(features.magnitude("x")))) == [
        *zip([0, 0, 1, 3, 21, 41])
    ]


def test_later_versions_of_scored_tickets_do_not_leak_into_models(
    spark, data_dir, tmp_path
):
    logs = read_logs(spark, f"{data_dir}/sf0.01")
    cutoff = models.TRAINING_END
    window = Window.partitionBy("id")
    updated_at = F.col("updated_at")
    assigned_at = F.min(F.when(F.col("assignee_id").isNotNull(), updated_at)).over(
        window
    )
    is_later = (F.min("created_at").over(window) >= instant(cutoff)) & (
        updated_at > assigned_at
    )
    overrides = {
        "tags": F.lit(["x"]),
        "priority": "x",
        "channel": "x",
        "custom_fields": "[]",
    }
    updates = {
        name: F.when(is_later, v).otherwise(F.col(name))
        for name, v in overrides.items()
    }
    updates["group_id"] = F.when(is_later, 0).otherwise(F.col("group_id"))
    jobs = [
        lambda logs, model_dir: predictions.queue_routing_model(
            logs.tickets, cutoff, model_dir
        ),
        lambda logs, model_dir: predictions.bot_escalation_model(
            logs, cutoff, model_dir
        ),
        lambda logs, model_dir: predictions.resolution_time_model(
            ticket_measures(ticket_facts(logs)), logs.tickets, cutoff, model_dir
        ),
    ]

    def make_task(run_id, job, input_logs):
        return lambda: [
            (r[0], r[-1]) for r in job(input_logs, f"{tmp_path}/{run_id}").collect()
        ]

    perturbed = logs._replace(tickets=logs.tickets.withColumns(updates))
    runs = [(job, input_logs) for job in jobs for input_logs in (logs, perturbed)]
    results = concurrently(
        spark, (make_task(run_id, *run) for run_id, run in enumerate(runs))
    )
    for baseline, actual in zip(results[::2], results[1::2], strict=True):
        assert baseline and dict(actual) == pytest.approx(
            dict(baseline), rel=1e-12, abs=1e-4
        )


@pytest.mark.parametrize(
    ("kind", "label", "examples", "expected"),
    [
        (token_model.BINARY_CLASSIFIER, "0D", 0, 0.5),
        (token_model.BINARY_CLASSIFIER, "0D", 3, 0.0),
        (token_model.BINARY_CLASSIFIER, "1D", 3, 1.0),
        (token_model.REGRESSOR, "2D", 1, 2.0),
        (token_model.MULTICLASS_CLASSIFIER, "'only'", 3, "only"),
        (token_model.MULTICLASS_CLASSIFIER, "'only'", 0, None),
    ],
)
def test_handles_empty_or_constant_training_data(
    spark, tmp_path, kind, label, examples, expected
):
    kind.fit(
        spark.range(examples).selectExpr("array('a') tokens", f"{label} label"),
        str(tmp_path),
    )
    scored = kind.score(spark.sql("SELECT array('unseen') AS tokens"), str(tmp_path))
    assert scored.first().estimate == pytest.approx(expected)
