"""Tests for export page ingestion. All responses, including malformed ones, are synthetic."""

import json
from datetime import datetime

import pytest

from tests.builders import audience, page, write_helpdesk
from tests.helpers import assert_same_rows, rows_of
from ticketloom import (
    Store,
    export_to_ticket_facts,
    export_to_weekly_mail,
    ticket_measures,
)
from ticketloom.config import FREE_TEXT_COLUMNS
from ticketloom.jobs import ingest
from ticketloom.operators.members import member_values
from ticketloom.plans import exports as export_queries
from ticketloom.plans import steps
from ticketloom.sources import exports, landing
from ticketloom.sources.logs import read_contact_lists, read_export_pages
from ticketloom.sources.schemas import DEFAULT_SCHEMA

EARLY = "2024-01-01T00:00:00Z"
LATE = "2024-01-02T00:00:00Z"


@pytest.fixture
def landed(spark, tmp_path_factory):
    def land_pages(*pages):
        folder = write_helpdesk(tmp_path_factory.mktemp("pages"), pages=pages)
        landing.write_landing_json(read_export_pages(spark, folder), f"{folder}/landed")
        return landing.scan_export_pages(spark, f"{folder}/landed")

    return land_pages


def test_invalid_pages_are_quarantined_unchanged(spark, landed, tmp_path):
    cases = [
        ('\n{"tickets"\n:[]}\n', 200, "ok"),
        ('{"tickets":[{"id":1,"id":2}]}', 200, "ok"),
        ('{"tickets":[]}', 429, "rate_limited"),
        ('{"tickets":[]}', 503, "http_error"),
        (None, 200, "malformed"),
        ('{"tickets":[{"id":1}', 200, "malformed"),
        ('{"tickets":[]}{"tickets":[]}', 200, "malformed"),
        ('{"tickets":[]},"more":1', 200, "malformed"),
        ('{"tickets":[]}}]]', 200, "malformed"),
        ('[{"tickets":[]}]', 200, "malformed"),
        ("<html>\r\nbusy</html>", 200, "malformed"),
        ('{"users":[]}', 200, "no_tickets"),
        ('{"tickets":"[]"}', 200, "no_tickets"),
    ]
    pages = landed(
        *(page(n, body, status) for n, (body, status, _) in enumerate(cases))
    )
    validated_df = ingest.validate_pages(pages, str(tmp_path)).orderBy("page_no")
    assert [row.verdict for row in validated_df.collect()] == [
        verdict for *_, verdict in cases
    ]
    quarantine_df = Store(spark, str(tmp_path)).read(ingest.QUARANTINE_TABLE)
    assert_same_rows(
        rows_of(quarantine_df.select("body", "http_status", "verdict")), cases[2:]
    )


def test_fetched_at_accepts_iso_timestamp_variants(spark, tmp_path):
    times = [
        "2024-01-20T10:00:00.5Z",
        "2024-01-20T12:00:00.500+02:00",
        "2024-01-20 10:00:00.5",
    ]
    (tmp_path / "1.json").write_text(
        "\n".join(json.dumps({"fetched_at": ts}) for ts in times)
    )
    parsed_df = landing.scan_export_pages(spark, str(tmp_path)).select("fetched_at")
    assert rows_of(parsed_df) == [(datetime(2024, 1, 20, 10, 0, 0, 500000),)] * 3


def test_invalid_values_become_null_without_dropping_the_record(landed, tmp_path):
    invalid = {
        "id": 1,
        "updated_at": 5,
        "status": "open",
        "assignee_id": "7",
        "tags": "x",
    }
    invalid |= {
        "satisfaction_rating": '{"score":"good"}',
        "custom_fields": 3,
        "group_id": 1.5,
    }
    body = {
        "tickets": [invalid, 7, None, {"status": "keyless"}, {"id": "2"}],
        "users": {"id": 7},
    }
    facts = ticket_measures(
        export_to_ticket_facts(landed(page(1, body)), str(tmp_path))
    )
    [row] = facts.collect()
    assert (row.ticket_id, row.status) == (1, "open")
    assert {
        row.updated_at,
        row.assignee_id,
        row.tags,
        row.score,
        row.tier,
        row.group_id,
    } == {None}
    assert not set(FREE_TEXT_COLUMNS) & set(facts.columns)


def test_ties_go_to_the_later_page_then_the_later_position(spark, tmp_path):
    def make_body(*statuses):
        tickets = [
            {"id": 1, "updated_at": EARLY, "status": status} for status in statuses
        ]
        return json.dumps({"tickets": tickets}, indent=1)

    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "export-2024-page-9.json").write_text(
        make_body("a", "b", "c")
    )
    (tmp_path / "files" / "export-2024-page-10.json").write_text(make_body("d", "e"))
    pages = landing.scan_page_files(spark, f"{tmp_path}/files")
    assert rows_of(
        export_to_ticket_facts(pages, f"{tmp_path}/out").select("status")
    ) == [("e",)]


def test_strict_mode_raises_on_invalid_pages_and_preserves_snapshot(
    spark, landed, tmp_path
):
    retried_pages = [page(1, "slow down", 429), page(2, {"tickets": [{"id": 1}]})]
    export_to_ticket_facts(landed(*retried_pages), str(tmp_path), strict=True)
    invalid_df = landed(
        *retried_pages, page(3, {"tickets": [{"id": 2}]}), page(4, {"users": []})
    )
    with pytest.raises(ingest.InvalidPageError, match="the first being 4"):
        export_to_ticket_facts(invalid_df, str(tmp_path), strict=True)
    assert exports.read_snapshot(spark, str(tmp_path)).count() == 1
    assert Store(spark, str(tmp_path)).read(ingest.QUARANTINE_TABLE).count() == 2


def test_export_with_start_time_extended_schema_csv_and_snapshot(
    spark, landed, tmp_path
):
    tickets = [
        {"id": 1, "updated_at": EARLY},
        {"id": 2, "updated_at": LATE, "assignee_id": 7, "form": 2, "via": {"app": "x"}},
        {"id": 3, "form": "2b"},
    ]
    users = [{"id": 7, "updated_at": EARLY, "name": "Ann"}]
    facts = export_to_ticket_facts(
        landed(page(1, {"tickets": tickets, "users": users})),
        f"{tmp_path}/out",
        start_time=int(datetime.fromisoformat(LATE).timestamp()),
        csv_path=f"{tmp_path}/csv",
        snapshot_path=f"{tmp_path}/snapshot",
        schema=DEFAULT_SCHEMA.widen(tickets="form string, via variant"),
    )
    actual = rows_of(facts.select("ticket_id", "name", "form", "via"))
    assert_same_rows(actual, [(2, "Ann", "2", '{"app":"x"}'), (3, None, "2b", None)])
    assert_same_rows(
        rows_of(exports.read_facts_csv(spark, f"{tmp_path}/csv")), rows_of(facts)
    )
    assert_same_rows(
        rows_of(exports.read_snapshot(spark, f"{tmp_path}/snapshot")), rows_of(facts)
    )


def test_incremental_load_supports_schema_evolution_and_is_idempotent(landed, tmp_path):
    body = {"tickets": [{"id": 1, "subject": "Hello", "form": "a"}]}
    ingest.load_export_records(landed(page(1, body)), str(tmp_path), "monday")
    schema = DEFAULT_SCHEMA.widen(tickets="form string")
    for _ in range(2):
        store = ingest.load_export_records(
            landed(page(2, body)), str(tmp_path), "tuesday", schema
        )
    actual = rows_of(store.read("tickets").select("page_no", "subject", "form"))
    assert_same_rows(actual, [(1, "Hello", None), (2, "Hello", "a")])


def test_non_string_values_in_string_fields_become_null(spark, tmp_path):
    statuses = [5, {"a": 1}, "5"]
    body = {
        "tickets": [{"status": status} for status in statuses],
        "users": [{"name": False}],
    }
    records = export_queries.export_records(
        spark, write_helpdesk(tmp_path, pages=[page(1, body)])
    )
    assert_same_rows(
        rows_of(records.select("status", "name")), [("5", None), *[(None, None)] * 3]
    )


def test_records_to_table_includes_all_entities_and_nested_fields(spark, tmp_path):
    body = {
        "tickets": [
            {"id": 1, "satisfaction_rating": {"score": "good"}, "custom_fields": [{}]}
        ],
        "users": [{"id": 2, "name": "Ann", "active": True}],
        "metric_sets": [
            {"id": 3, "ticket_id": 1, "reply_time_in_minutes": {"business": 5}}
        ],
    }
    records_df = steps.records_to_table(
        spark, write_helpdesk(tmp_path, pages=[page(1, body)])
    )
    rows = records_df.drop("page_no", "record_no", "fetched_at").orderBy("id").collect()
    assert [[value for value in row if value is not None] for row in rows] == [
        ["tickets", 1, '{"score":"good"}', "[{}]"],
        ["users", 2, "Ann", True],
        ["metric_sets", 3, 1, '{"business":5}'],
    ]


def test_weekly_mail_job_preserves_undeclared_and_extended_fields(spark, tmp_path):
    tickets = [
        {"id": 1, "only_in_older": 1},
        {
            "id": 1,
            "form": 2,
            "Form": None,
            "a.b `c`": {"n": 2**63},
            "subject": "private words",
        },
        {"id": 2, "form": "2b", "Form": [True], "status": 5, "assignee_id": 7},
    ]
    others = {
        "metric_sets": [{"ticket_id": 1, "form": 0.1}],
        "users": [{"id": 7, "name": "Ann"}],
    }
    folder = write_helpdesk(
        tmp_path, [page(1, {"tickets": tickets} | others)], [audience("a", [])]
    )
    pages = read_export_pages(spark, folder)
    root = f"{tmp_path}/store"
    schema = DEFAULT_SCHEMA.widen(tickets="form string").with_all_members()
    facts = export_to_ticket_facts(
        pages, root, csv_path=f"{tmp_path}/csv", schema=schema
    )
    assert exports.read_facts_csv(spark, f"{tmp_path}/csv").columns == facts.columns

    mail_args = {
        "as_of": datetime(2024, 1, 29),
        "sender": "desk@example.com",
        "audience_id": "a",
    }
    export_to_weekly_mail(pages, read_contact_lists(spark, folder), root, **mail_args)
    snapshot_df = exports.read_snapshot(spark, root)
    assert snapshot_df.columns == facts.columns and "form" in facts.columns
    expected = [
        (1, "tickets", "id", "number", None, "1"),
        (1, "tickets", "form", "number", None, "2"),
        (1, "tickets", "a.b `c`", "object", None, f'{{"n":{2**63}}}'),
        (1, "metric_sets", "ticket_id", "number", None, "1"),
        (1, "metric_sets", "form", "number", None, "0.1"),
        (2, "tickets", "id", "number", None, "2"),
        (2, "tickets", "form", "string", "2b", '"2b"'),
        (2, "tickets", "Form", "array", None, "[true]"),
        (2, "tickets", "status", "number", None, "5"),
        (2, "tickets", "assignee_id", "number", None, "7"),
        (2, "users", "name", "string", "Ann", '"Ann"'),
    ]
    assert_same_rows(rows_of(member_values(snapshot_df)), expected)
