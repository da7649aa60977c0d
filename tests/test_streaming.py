"""Tests for streaming jobs, stopped after each input batch and resumed from their checkpoint.

All records, names and text are synthetic.
"""

from datetime import datetime, timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import metric_set, page, ticket, user, write_helpdesk, write_log
from tests.helpers import assert_same_rows, counting_rows, rows_of, run_sql, settings
from ticketloom import Logs, Store
from ticketloom.plans.catalog import all_sql_statements
from ticketloom.sources.keyed_table import MAX_FOLDERS
from ticketloom.sources.landing import write_landing_json
from ticketloom.sources.logs import read_export_pages, read_log
from ticketloom.streaming import activity, alerts, feeds, ingest, scorecard
from ticketloom.streaming.job import StreamJob
from ticketloom.streaming.sessions import agent_sessions

START = datetime(2024, 1, 23)


def start_plus(**offset):
    return START + timedelta(**offset)


class StreamHarness:
    """Manage a landing folder and a streaming source for each of the three entities."""

    def __init__(self, spark, folder):
        self.root = f"{folder}/store"
        self._folder, self._arrival = folder, count(1)
        for entity in Logs._fields:
            (folder / entity).mkdir()
        self.feeds = Logs.build(
            lambda name: feeds.stream_log(spark, f"{folder}/{name}", name)
        )

    def deliver(self, job, **records):
        """Write records to the landing folders, process all new input and return the result."""
        for entity, rows in records.items():
            sequenced = [{"seq": next(self._arrival)} | row for row in rows]
            write_log(
                self._folder / entity / f"{next(self._arrival)}.parquet",
                entity,
                sequenced,
            )
        return job.catch_up().result()


@pytest.fixture
def inbox(spark, tmp_path):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield StreamHarness(spark, tmp_path)


def test_job_can_start_with_empty_source(inbox):
    job = ingest.current_tickets(inbox.feeds.tickets, inbox.root).catch_up()
    assert inbox.deliver(job, tickets=[ticket(1, START, "open")]).count() == 1


def test_stale_version_does_not_overwrite_or_restore_tickets(inbox):
    job = ingest.current_tickets(inbox.feeds.tickets, inbox.root)
    inbox.deliver(
        job,
        tickets=[ticket(1, start_plus(days=1), "solved"), ticket(2, None, "deleted")],
    )
    current = inbox.deliver(
        job, tickets=[ticket(key, START, "open") for key in (1, 2, 3)]
    )
    assert_same_rows(
        rows_of(current.select("ticket_id", "status")), [(1, "solved"), (3, "open")]
    )


@pytest.mark.parametrize(
    "stored_first", [False, True], ids=["before commit", "after commit"]
)
def test_batch_is_applied_exactly_once_after_failure(inbox, monkeypatch, stored_first):
    job = activity.hourly_activity(inbox.feeds.tickets, inbox.root)
    first = ticket(1, start_plus(minutes=10), None)
    second = ticket(2, start_plus(minutes=5), None)
    inbox.deliver(job, tickets=[first, first, ticket(1, None, None)])

    original_commit = StreamJob._commit_batch

    def fail_commit(self, batch_df, batch_id):
        if stored_first:
            original_commit(self, batch_df, batch_id)
        raise InterruptedError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StreamJob, "_commit_batch", fail_commit)
        inbox.deliver(job, tickets=[first, second])
    counts = inbox.deliver(job, tickets=[second])
    assert rows_of(counts) == [
        (START, None, 2, start_plus(minutes=5), start_plus(minutes=10))
    ]


def test_live_scorecard_retracts_superseded_contributions(inbox):
    job = scorecard.live_scorecard(inbox.feeds, inbox.root, datetime(2024, 1, 29))

    def run_batch(**records):
        columns = (
            "assignee_group",
            "solved_tickets",
            "backlog_tickets",
            "avg_first_reply_time",
        )
        return rows_of(inbox.deliver(job, **records).select(*columns))

    solved_metrics = metric_set(1, START, "2024-01-23T00:00:00Z", minutes=30)
    assert run_batch(users=[user(9, START, "Bot")], metric_sets=[solved_metrics]) == []
    assert run_batch(tickets=[ticket(1, START, "solved", 9)]) == [("Bot", 1, 0, 0.5)]
    assert run_batch(users=[user(9, start_plus(days=1), "Bo")]) == [
        ("Support Team", 1, 0, 0.5)
    ]
    assert run_batch(tickets=[ticket(1, start_plus(days=1), "open")]) == [
        ("Support Team", 0, 1, None)
    ]
    assert run_batch(tickets=[ticket(1, start_plus(days=2), "deleted")]) == []


def test_late_event_merges_two_sessions(inbox):
    job = agent_sessions(inbox.feeds.tickets, inbox.root)

    def run_batch(*events):
        versions = [
            ticket(key, start_plus(minutes=minute), "open", 7) for key, minute in events
        ]
        return sorted(rows_of(inbox.deliver(job, tickets=versions).drop("assignee_id")))

    assert len(run_batch((1, 0), (1, 60), (2, 90), (2, 121))) == 3
    last_session = (start_plus(minutes=121), start_plus(minutes=121), 1, 1)
    assert run_batch((1, 30), (1, 60)) == [
        (START, start_plus(minutes=90), 4, 2),
        last_session,
    ]
    assert run_batch((3, -30)) == [
        (start_plus(minutes=-30), start_plus(minutes=90), 5, 3),
        last_session,
    ]


def test_repeated_updates_are_deduplicated_before_shuffle(spark):
    updates_df = spark.range(0, 30_000, 1, 3).selectExpr(
        "if(id % 100 = 0, id, -1) AS id",
        "timestamp_ntz'2024-03-10 02:30:00.000001' AS updated_at",
        "CASE id % 3 WHEN 0 THEN 'open' WHEN 1 THEN '' END AS status",
    )
    deduplicated = rows_of(activity.deduplicate_within_batches(updates_df))
    assert set(deduplicated) == set(rows_of(updates_df.distinct()))
    assert len(deduplicated) == 300 + 3 * 3


def test_late_metric_permanently_replaces_unmatched_row(inbox):
    job = activity.solves_with_metrics(
        inbox.feeds.tickets, inbox.feeds.metric_sets, inbox.root
    )

    def run_batch(**records):
        return sorted(
            rows_of(inbox.deliver(job, **records).select("ticket_seq", "metric_seq"))
        )

    solved_ticket = ticket(1, start_plus(minutes=3), "solved", seq=100)
    non_matching = [
        metric_set(1, ts) for ts in (START, start_plus(minutes=8, seconds=1), None)
    ]
    matching = [
        metric_set(1, start_plus(minutes=minute), seq=200 + minute)
        for minute in (3, 8, 8)
    ]
    assert run_batch(tickets=[solved_ticket], metric_sets=non_matching) == [(100, None)]
    assert run_batch(metric_sets=matching) == [(100, 203), (100, 208)]
    assert run_batch(tickets=[solved_ticket]) == [(100, 203), (100, 208)]


def test_metrics_join_uses_two_state_stores_per_partition(inbox, tmp_path):
    job = activity.solves_with_metrics(
        inbox.feeds.tickets, inbox.feeds.metric_sets, inbox.root
    )
    inbox.deliver(
        job, tickets=[ticket(1, START, "solved")], metric_sets=[metric_set(1, START)]
    )
    assert len(list(tmp_path.glob("store/_checkpoint/state/*/0/**/1.changelog"))) == 2


@pytest.mark.parametrize("provider", ["RocksDB", "HDFSBacked"])
def test_metrics_join_handles_duplicates_and_nulls_across_restarts(
    spark, inbox, provider
):
    job = activity.solves_with_metrics(
        inbox.feeds.tickets, inbox.feeds.metric_sets, inbox.root
    )
    package = "org.apache.spark.sql.execution.streaming.state"
    provider_class = f"{package}.{provider}StateStoreProvider"

    def run_batch(**records):
        # Simulate an application restart so all state must be restored from the checkpoint.
        getattr(spark._jvm, f"{package}.StateStore").stop()
        with settings(
            spark, {"spark.sql.streaming.stateStore.providerClass": provider_class}
        ):
            result_df = inbox.deliver(
                job, **{entity: rows * 2 for entity, rows in records.items()}
            )
        return rows_of(
            result_df.select("ticket_seq", "metric_seq", "replies", "reply_hours")
        )

    tickets = [
        ticket(1, START, "solved", seq=101),
        ticket(2, START, "solved", seq=102),
        ticket(None, START, "solved", seq=103),
        ticket(1, None, "solved", seq=104),
        ticket(1, START, None, seq=105),
    ]
    metrics = [
        metric_set(1, start_plus(minutes=1), replies=2, minutes=30, seq=201),
        metric_set(2, None, seq=202),
        {"seq": 203, "updated_at": START},
    ]
    expected = [(101, 201, 2, 0.5), (103, None, None, None)]
    unmatched = (102, None, None, None)
    assert run_batch(tickets=[], metric_sets=[]) == []
    assert_same_rows(
        run_batch(tickets=tickets, metric_sets=metrics), [*expected, unmatched]
    )

    metrics.append(metric_set(2, START, seq=204, reply_time_in_minutes=None))
    expected.append((102, 204, None, None))
    assert_same_rows(run_batch(metric_sets=metrics), expected)

    tickets.append(ticket(1, start_plus(minutes=-4), "solved", seq=106))
    assert_same_rows(run_batch(tickets=tickets), [*expected, (106, 201, 2, 0.5)])


def test_metrics_join_deduplicates_across_arrow_batches(spark, inbox):
    job = activity.solves_with_metrics(
        inbox.feeds.tickets, inbox.feeds.metric_sets, inbox.root
    )
    solved_ticket = ticket(1, START, "solved", seq=100)
    metric = metric_set(1, START, seq=200)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        result_df = inbox.deliver(
            job, tickets=[solved_ticket] * 20, metric_sets=[metric] * 20
        )
    assert rows_of(result_df.select("ticket_seq", "metric_seq")) == [(100, 200)]


def test_earlier_bad_rating_corrects_alert(spark, inbox, tmp_path):
    lookup_folder = write_helpdesk(tmp_path / "lookups", users=[user(7, START, "Ann")])
    users_df = read_log(spark, lookup_folder, "users")
    job = alerts.bad_rating_alerts(inbox.feeds.tickets, users_df, inbox.root)
    initial_df = inbox.deliver(job, tickets=[ticket(1, None, "solved", None, "bad")])
    assert rows_of(initial_df) == [(1, None, None, None, None)]
    late = [
        ticket(1, START, "solved", 7, "bad", "pro"),
        ticket(1, start_plus(days=1), "deleted"),
    ]
    assert rows_of(inbox.deliver(job, tickets=late)) == [(1, START, 7, "Ann", "pro")]


def test_idle_alert_fires_on_event_time_and_is_retracted_by_late_version(inbox):
    job = alerts.idle_ticket_alerts(inbox.feeds.tickets, inbox.root)

    def run_batch(*versions):
        alerts_df = inbox.deliver(job, tickets=versions)
        return rows_of(alerts_df.select("ticket_id", "idle_since", "resumed_at"))

    assert (
        run_batch(ticket(1, START, "new"), ticket(2, start_plus(hours=48), "solved"))
        == []
    )
    assert run_batch(ticket(2, start_plus(hours=48, seconds=1), "closed")) == [
        (1, START, None)
    ]
    assert run_batch(ticket(1, start_plus(hours=60), "solved")) == [
        (1, START, start_plus(hours=60))
    ]
    assert run_batch(ticket(1, start_plus(hours=48), "open")) == []


def test_old_idle_alert_is_updated_when_ticket_resumes(inbox):
    job = alerts.idle_ticket_alerts(inbox.feeds.tickets, inbox.root)
    old_versions = [ticket(1, start_plus(days=day), "open") for day in (0, 5, 6)]
    inbox.deliver(
        job, tickets=[*old_versions, ticket(2, start_plus(days=40), "solved")]
    )
    alerts_df = inbox.deliver(job, tickets=[ticket(1, start_plus(days=41), "solved")])
    gaps = sorted(rows_of(alerts_df.select("idle_since", "resumed_at")))
    assert gaps == [
        (START, start_plus(days=5)),
        (start_plus(days=6), start_plus(days=41)),
    ]


def test_pages_are_ingested_exactly_once_across_restarts(spark, tmp_path):
    def ingest_pages(name, *pages):
        pages_df = read_export_pages(
            spark, write_helpdesk(tmp_path / name, pages=pages)
        )
        write_landing_json(pages_df, f"{tmp_path}/landed")
        stream_df = feeds.stream_pages(spark, f"{tmp_path}/landed")
        ingest.page_ingest(stream_df, f"{tmp_path}/store").catch_up()

    body = {"tickets": [{"id": 1, "subject": "private words"}, 7]}
    ingest_pages("first", page(1, body))
    ingest_pages("second", page(2, body), page(3, "slow down", 429))
    store = Store(spark, f"{tmp_path}/store")
    actual = rows_of(store.read("tickets").select("page_no", "record_no", "id"))
    assert_same_rows(actual, [(1, 0, 1), (1, 1, None), (2, 0, 1), (2, 1, None)])
    assert "subject" not in store.read("tickets").columns
    assert rows_of(store.read("quarantine").select("page_no", "verdict")) == [
        (3, "rate_limited")
    ]


def test_replay_in_arrival_order_matches_sql(spark, data_dir, tmp_path):
    """Replay enough micro-batches to trigger compaction, each covering a short time range."""
    folder = f"{data_dir}/sf0.01"
    num_batches = MAX_FOLDERS + 2
    log_df = read_log(spark, folder, "tickets").coalesce(1).sortWithinPartitions("seq")
    stream_df = feeds.replay_log(log_df, f"{tmp_path}/feed", "tickets", num_batches)
    jobs = {
        "stream_agent_sessions": agent_sessions(stream_df, f"{tmp_path}/sessions"),
        "stream_idle_ticket_alerts": alerts.idle_ticket_alerts(
            stream_df, f"{tmp_path}/alerts"
        ),
    }
    for query in [job.start(availableNow=True) for job in jobs.values()]:
        query.awaitTermination()
    for name, job in jobs.items():
        assert Store(spark, job.root).version == num_batches
        assert_same_rows(
            rows_of(job.result()), run_sql(folder, all_sql_statements()[name])[1]
        )


@pytest.mark.parametrize("build", [agent_sessions, alerts.idle_ticket_alerts])
def test_rows_read_per_batch_stay_bounded_as_history_grows(spark, inbox, build):
    """Simulate a continuously active bot that updates a new ticket every ten minutes."""
    job = build(inbox.feeds.tickets, inbox.root)
    rows_per_week = 7 * 24 * 6

    def count_rows_read(first_week, num_weeks):
        ticket_ids = range(
            first_week * rows_per_week, (first_week + num_weeks) * rows_per_week
        )
        versions = [
            ticket(n, start_plus(minutes=10 * n), "open", 7) for n in ticket_ids
        ]
        with counting_rows(spark) as row_counts:
            inbox.deliver(job, tickets=versions)
        return row_counts["read"]

    _, early_count, _, _, late_count = map(
        count_rows_read, (0, 1, 2, 22, 23), (1, 1, 20, 1, 1)
    )
    assert 0 < late_count <= 1.2 * early_count
