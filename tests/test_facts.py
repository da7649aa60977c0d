"""Tests for building, exporting and maintaining the fact table. Names and text are synthetic."""

import csv
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.awkward_helpdesk import write_edge_case_helpdesk
from tests.builders import metric_set, ticket, user, write_helpdesk
from tests.helpers import (
    LARGE_DATA_CONF,
    assert_same_rows,
    counting_rows,
    rows_of,
    settings,
)
from ticketloom import Logs, Store, read_logs, ticket_facts
from ticketloom.config import FREE_TEXT_COLUMNS
from ticketloom.jobs import maintenance
from ticketloom.sources import exports
from ticketloom.sources.files import HadoopFileSystem


@pytest.fixture(scope="module")
def logs(spark, tmp_path_factory):
    return read_logs(
        spark, write_edge_case_helpdesk(tmp_path_factory.mktemp("facts"), seed=2)
    )


def test_deduplication_prefers_null_then_latest_timestamp_then_last_ingested(
    spark, tmp_path
):
    versions = [
        ticket(1, None, "undated"),
        ticket(1, "2024-01-02", "dated"),
        ticket(2, "2024-01-02", "first"),
        ticket(2, "2024-01-02", "second"),
        ticket(3, "2024-01-02", "deleted"),
        ticket(3, "2024-01-01", "open"),
    ]
    facts = ticket_facts(read_logs(spark, write_helpdesk(tmp_path, tickets=versions)))
    assert_same_rows(
        rows_of(facts.select("ticket_id", "status")), [(1, "undated"), (2, "second")]
    )


def test_duplicates_and_row_order_do_not_affect_facts(logs):
    shuffled = Logs(*(log.union(log).repartition(5) for log in logs))
    assert_same_rows(rows_of(ticket_facts(shuffled)), rows_of(ticket_facts(logs)))


def test_extra_columns_pass_through_without_name_collisions(logs):
    widened = Logs(*(log.withColumn("url", F.lit("somewhere")) for log in logs))
    facts = ticket_facts(
        widened._replace(tickets=widened.tickets.withColumn("name", F.lit("own")))
    )
    assert {"url", "metric_url", "name", "ticket_name"} <= set(facts.columns)
    assert len(set(facts.columns)) == len(facts.columns)


def test_csv_export_round_trips_edge_cases_and_is_standard_csv(spark, tmp_path):
    texts = ['a,"b"', "back\\slash\\", " padded\t", "one\ntwo\r\nthree\r", "\U0001f600"]
    texts += ['""', "#", "null"]
    versions = [
        ticket(
            2**63 - 1 - n,
            datetime(2024, 3, 10, 2, 30, 0, n),
            text,
            tags=[text, None, ""] * n,
        )
        for n, text in enumerate(texts)
    ]
    versions.append(ticket(1, None, None, subject="private words"))
    facts = ticket_facts(read_logs(spark, write_helpdesk(tmp_path, tickets=versions)))
    exports.write_facts_csv(facts.union(facts), f"{tmp_path}/export")
    exports.write_facts_csv(facts, f"{tmp_path}/export")
    assert_same_rows(
        rows_of(exports.read_facts_csv(spark, f"{tmp_path}/export")), rows_of(facts)
    )

    records = []
    for path in (tmp_path / "export").rglob("*.csv"):
        assert b"private words" not in path.read_bytes()
        with path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    assert sorted(record["status"] for record in records) == sorted([*texts, ""])


def test_export_from_previous_run_is_listed_as_unused_but_not_deleted(
    spark, tmp_path, monkeypatch
):
    previous_export = exports.write_facts_csv(spark.range(3), str(tmp_path))
    monkeypatch.setattr(exports, "_own_exports", {})
    exports.write_facts_csv(spark.range(1), str(tmp_path))
    assert exports.read_facts_csv(spark, str(tmp_path)).count() == 1
    assert Store(spark, str(tmp_path)).unused_folders() == [previous_export]


def test_snapshot_replaces_previous_snapshot(spark, logs, tmp_path):
    facts = ticket_facts(logs)
    exports.snapshot_facts(facts.select("ticket_id"), str(tmp_path))
    exports.snapshot_facts(facts, str(tmp_path))
    snapshot = exports.read_snapshot(spark, str(tmp_path))
    assert snapshot.dtypes == facts.dtypes
    assert_same_rows(rows_of(snapshot), rows_of(facts))


def test_log_compaction_preserves_facts_and_is_idempotent(spark, logs, tmp_path):
    maintenance.compact_logs(logs, str(tmp_path))
    compacted = maintenance.read_compacted_logs(spark, str(tmp_path))
    assert not set(FREE_TEXT_COLUMNS) & set(compacted.tickets.columns)
    assert_same_rows(rows_of(ticket_facts(compacted)), rows_of(ticket_facts(logs)))

    rerun = maintenance.compact_logs(compacted, str(tmp_path))
    assert all(
        rerun.read(entity).where("rows_dropped > 0").isEmpty()
        for entity in Logs._fields
    )


def test_incremental_loads_are_idempotent_and_atomic(spark, tmp_path, monkeypatch):
    def build_batch(name, **rows):
        return read_logs(spark, write_helpdesk(tmp_path / name, **rows))

    def apply_batch(logs, load_id):
        return maintenance.apply_load(Store(spark, f"{tmp_path}/store"), logs, load_id)

    def read_stored_facts():
        facts = maintenance.FACTS.read(Store(spark, f"{tmp_path}/store"))
        return sorted(rows_of(facts.select("ticket_id", "status", "name", "replies")))

    first_batch = build_batch(
        "first",
        tickets=[ticket(key, "2024-01-05", "open", key) for key in (1, 2, 3, 4)]
        + [ticket(5, "2024-01-05", "deleted")],
        users=[user(1, "2024-01-01", "Ann"), user(6, "2024-01-01", "Early")],
        metric_sets=[metric_set(6, "2024-01-01", replies=6)],
    )
    second_batch = build_batch(
        "second",
        tickets=[
            ticket(3, "2024-01-06", "deleted"),
            ticket(4, "2024-01-04", "new", 4),
            ticket(5, "2024-01-04", "open"),
            ticket(6, "2024-01-06", "new", 6),
        ],
        users=[user(1, "2024-01-06", "Anne"), user(4, "2024-01-01", "Late")],
        metric_sets=[metric_set(2, "2024-01-06", replies=2)],
    )
    assert apply_batch(first_batch, "first")
    initial_facts = read_stored_facts()
    assert [row[0] for row in initial_facts] == [1, 2, 3, 4]

    def raise_interrupted(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(HadoopFileSystem, "create_text", raise_interrupted)
        apply_batch(second_batch, "second")
    assert read_stored_facts() == initial_facts

    expected = [
        (1, "open", "Anne", None),
        (2, "open", None, 2),
        (4, "open", "Late", None),
    ]
    expected.append((6, "new", "Early", 6))
    assert apply_batch(second_batch, "second")
    assert not apply_batch(second_batch, "second")
    assert read_stored_facts() == expected
    assert apply_batch(first_batch, "first, delivered again")
    assert read_stored_facts() == expected


def test_monthly_load_is_reprocessed_when_new_rows_arrive(spark, tmp_path):
    def merge_batch(name, keys):
        rows = [
            ticket(key, "2024-01-05", "open", fetched_at=f"2024-01-0{key}")
            for key in keys
        ]
        logs = read_logs(spark, write_helpdesk(tmp_path / name, tickets=rows))
        facts = maintenance.apply_monthly_loads(logs, f"{tmp_path}/store")
        assert_same_rows(rows_of(facts), rows_of(ticket_facts(logs)))
        return Store(spark, f"{tmp_path}/store").version

    assert [
        merge_batch("a", [5]),
        merge_batch("b", [5, 6]),
        merge_batch("c", [5, 6]),
    ] == [1, 2, 2]


def test_small_load_avoids_full_table_scan_and_shuffle(spark, tmp_path):
    def apply_batch(name, keys):
        path = write_helpdesk(
            tmp_path / name,
            tickets=[{"id": key, "assignee_id": key} for key in keys],
            metric_sets=[{"ticket_id": key} for key in keys],
            users=[{"id": key, "name": "Ann"} for key in keys],
        )
        maintenance.apply_load(
            Store(spark, f"{tmp_path}/store"), read_logs(spark, path), name
        )

    apply_batch("big", range(150_000))
    with counting_rows(spark) as row_counts:
        apply_batch("small", range(149_990, 150_000))
    assert 0 < row_counts["read"] < 150_000 and row_counts["shuffled"] < 1_000


def test_load_has_bounded_read_amplification(spark, tmp_path):
    keys = range(2_000)

    def measure_rows_read_per_ticket(day):
        path = write_helpdesk(
            tmp_path / day,
            tickets=[ticket(key, day, "open", 7) for key in keys],
            metric_sets=[metric_set(key, day) for key in keys],
            users=[user(7, day, "Ann")],
        )
        with counting_rows(spark) as row_counts:
            maintenance.apply_load(
                Store(spark, f"{tmp_path}/store"), read_logs(spark, path), day
            )
        return row_counts["read"] // len(keys)

    assert measure_rows_read_per_ticket("2024-01-05") <= 5
    assert measure_rows_read_per_ticket("2024-01-06") <= 13


@pytest.mark.parametrize("plans", [{}, LARGE_DATA_CONF], ids=["small", "as if huge"])
def test_loads_handle_null_ids_duplicates_and_empty_batches(spark, tmp_path, plans):
    store = Store(spark, f"{tmp_path}/store")

    def merge_batch(name, **logs):
        path = write_helpdesk(
            tmp_path / name, **{log: rows * 2 for log, rows in logs.items()}
        )
        with settings(spark, plans):
            maintenance.apply_load(store, read_logs(spark, path), name)
        return rows_of(
            maintenance.FACTS.read(store).select("ticket_id", "name", "replies")
        )

    min_long, max_long = -(2**63), 2**63 - 1
    assignees = {None: 7, min_long: 7, max_long: None}
    edge_case_logs = {
        "tickets": [
            ticket(key, None, None, assignee) for key, assignee in assignees.items()
        ],
        "metric_sets": [
            {"ticket_id": None, "replies": 1},
            {"ticket_id": max_long, "replies": 2},
        ],
        "users": [user(None, None, "Nobody"), user(7, None, "Ann")],
    }
    expected = [(min_long, "Ann", None), (max_long, None, 2)]
    assert_same_rows(merge_batch("first", **edge_case_logs), expected)
    assert_same_rows(merge_batch("empty"), expected)
    assert_same_rows(merge_batch("again", **edge_case_logs), expected)
    null_name_rows = merge_batch("name removed", users=[user(7, None, None, seq=100)])
    assert_same_rows(null_name_rows, [(min_long, None, None), (max_long, None, 2)])
