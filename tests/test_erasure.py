"""Erasure removes only the PII of deactivated customers. All customers are fictional."""

from datetime import datetime

import pytest

from tests.builders import metric_set, ticket, user, write_helpdesk
from tests.helpers import LARGE_DATA_CONF, assert_same_rows, rows_of, settings
from ticketloom import read_logs, ticket_facts, weekly_report
from ticketloom.jobs.erasure import erase_requesters, erasure_audit

RATING_WITH_COMMENT = '{"score": "good", "comment": "Thanks from Kim"}'


def make_user(key, updated_at, active, role="end-user"):
    return user(key, updated_at, f"User {key}", email="", user_role=role, active=active)


def make_ticket(
    key, updated_at, status, requester_id, rating=RATING_WITH_COMMENT, **overrides
):
    text_fields = {"subject": "Help", "description": "", "satisfaction_rating": rating}
    return ticket(
        key,
        updated_at,
        status,
        3,
        requester_id=requester_id,
        **text_fields,
        **overrides,
    )


# Only user 1 is erased. The others are reactivated, assignees, staff or have a null active flag.
USERS = [
    *(make_user(1, None, False), make_user(1, "2024-01-02", True)),
    *(make_user(2, "2024-01-01", False), make_user(2, "2024-01-02", True)),
    make_user(3, "2024-01-01", False),
    make_user(4, "2024-01-01", False, "agent"),
    make_user(5, "2024-01-01", None),
]
TICKETS = [
    make_ticket(10, "2024-01-23", "open", 1, '{"score": 5, "comment": "Kim here"}'),
    *[make_ticket(10, "2024-01-24", "solved", 2, seq=99)] * 2,
    make_ticket(11, "2024-01-24", "deleted", 1, '{"comment": "Kim was cut o'),
    make_ticket(12, "2024-01-24", "solved", 2),
    make_ticket(13, "2024-01-24", "open", None, None),
]


@pytest.fixture(scope="module")
def logs(spark, tmp_path_factory):
    metrics = [
        metric_set(key, "2024-01-24", "2024-01-24T10:00:00Z", 1, 60) for key in (10, 12)
    ]
    tables = {"tickets": TICKETS, "users": USERS, "metric_sets": metrics}
    return read_logs(spark, write_helpdesk(tmp_path_factory.mktemp("logs"), **tables))


@pytest.fixture(scope="module")
def store(spark, logs, tmp_path_factory):
    with settings(spark, LARGE_DATA_CONF):
        return erase_requesters(
            logs.tickets, logs.users, str(tmp_path_factory.mktemp("erased"))
        )


def test_redacts_only_pii_of_erased_customers(logs, store):
    tickets, users = (
        [row.asDict() for row in log.collect()] for log in (logs.tickets, logs.users)
    )
    for row in tickets:
        if row["id"] in (10, 11):
            row["satisfaction_rating"] = (
                '{"score":"good"}' if row["status"] == "solved" else None
            )
            row.update(requester_id=None, subject=None, description=None)
    for row in users:
        if row["id"] == 1:
            row.update(name=None, email=None)
    for entity, expected in (("tickets", tickets), ("users", users)):
        assert store.read(entity).dtypes == logs.of(entity).dtypes
        assert_same_rows(
            rows_of(store.read(entity)), [tuple(row.values()) for row in expected]
        )


def test_audit_counts_remaining_values(store):
    expected = [
        ("tickets", 10, True, 3, 0, 2, 0),
        ("tickets", 11, True, 1, 0, 0, 0),
        ("tickets", 12, False, 1, 3, 1, 1),
        ("tickets", 13, False, 1, 2, 0, 0),
        ("users", 1, True, 2, 0, 0, 0),
        ("users", 2, False, 2, 4, 0, 0),
        *(("users", key, False, 1, 2, 0, 0) for key in (3, 4, 5)),
    ]
    assert_same_rows(rows_of(erasure_audit(store)), expected)


def test_erasure_does_not_change_the_weekly_report(logs, store):
    def collect_report(source):
        tables = weekly_report(ticket_facts(source), datetime(2024, 1, 29)).tables()
        return list(map(rows_of, tables))

    after = collect_report(
        logs._replace(tickets=store.read("tickets"), users=store.read("users"))
    )
    assert all(after) and after == collect_report(logs)


def test_erasure_is_idempotent(store, tmp_path):
    rerun_store = erase_requesters(
        store.read("tickets"), store.read("users"), str(tmp_path)
    )
    for entity in ("tickets", "users"):
        assert_same_rows(rows_of(rerun_store.read(entity)), rows_of(store.read(entity)))
