"""Boundary-condition tests for the analyses, with hand-computed expected rows. All people are fictional."""

from datetime import date, datetime, timedelta

import pytest

from tests.builders import (
    to_datetime,
    audience,
    metric_set,
    page,
    ticket,
    user,
    write_helpdesk,
)
from tests.helpers import assert_same_rows, rows_of
from ticketloom.plans.catalog import all_queries

MONDAY = datetime(2024, 1, 8)


def monday_plus(**offset):
    return MONDAY + timedelta(**offset)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, *columns, **tables):
        result_df = all_queries()[name](spark, write_helpdesk(tmp_path, **tables))
        return rows_of(result_df.select(*columns or result_df.columns))

    return run_query


def test_repeat_contact_window_excludes_solve_time_and_includes_seven_day_limit(run):
    contact_times = {
        1: MONDAY,
        2: monday_plus(days=7),
        3: monday_plus(days=7, microseconds=1),
        4: monday_plus(seconds=1),
    }
    solved_tickets = [
        ticket(key, MONDAY, "solved", 9, requester_id=key) for key in contact_times
    ]
    new_tickets = [
        ticket(10 + key, ts, "new", requester_id=key, created_at=ts)
        for key, ts in contact_times.items()
    ]
    metrics = [
        metric_set(key, MONDAY, "2024-01-08T00:00:00Z", 1 + key // 3)
        for key in contact_times
    ]
    tables = {
        "tickets": solved_tickets + new_tickets,
        "metric_sets": metrics,
        "users": [user(9, MONDAY, "Ann")],
    }
    assert run("repeat_contacts", **tables) == [("Ann", 4, 2, 2, 25.0)]


def test_solve_is_attributed_to_assignee_as_of_solve_time(run):
    assignments = [
        (monday_plus(hours=-1), 6),
        (MONDAY, 6),
        (MONDAY, 7),
        (monday_plus(microseconds=1), 8),
    ]
    actual = run(
        "solver_credit",
        tickets=[
            ticket(1, ts, "solved", assignee_id) for ts, assignee_id in assignments
        ],
        metric_sets=[metric_set(1, MONDAY, "2024-01-08T00:00:00+05:00")],
        users=[
            user(7, MONDAY, "Then"),
            user(7, monday_plus(seconds=1), "Now"),
            user(8, None, "Other"),
        ],
    )
    assert actual == [(1, MONDAY, 8, "Other", 7, "Then", True)]


def test_status_change_at_midnight_counts_toward_next_day(run):
    states = [
        ("2024-01-08T23:59:59", "open"),
        ("2024-01-10", "pending"),
        ("2024-01-11", "deleted"),
    ]
    actual = run(
        "daily_backlog",
        tickets=[ticket(1, *state) for state in [*states, (None, "open")]],
    )
    daily_counts = [(8, 1, 0), (9, 1, 0), (10, 0, 1)]
    assert_same_rows(
        actual,
        [(date(2024, 1, day), None, *counts, 1) for day, *counts in daily_counts],
    )


def test_simultaneous_unassignment_and_assignment_do_not_increase_peak_load(run):
    versions = [
        ticket(1, MONDAY, "open", 7),
        ticket(1, monday_plus(hours=1), "open", 8),
    ]
    versions += [
        ticket(2, monday_plus(hours=1), "pending", 7),
        ticket(2, monday_plus(hours=2), "hold", 7),
    ]
    actual = run("agent_peak_load", tickets=versions)
    assert_same_rows(actual, [(7, 1, MONDAY, 0), (8, 1, monday_plus(hours=1), 1)])


def test_reopen_rates_ignore_close_after_solve_and_unrecognized_status(run):
    statuses = ["solved", "closed", "Open", "solved", "hold", "closed"]
    versions = [
        ticket(1, monday_plus(hours=n), status, 7) for n, status in enumerate(statuses)
    ]
    assert run("reopen_rates", tickets=versions) == [(7, 2, 1, 50.0, 4.0)]


def test_volume_spike_must_exceed_three_standard_deviations(run):
    """Two tickets on every other day give a mean and a standard deviation of exactly 1."""
    day_offsets = {
        queue: [*range(0, 28, 2)] * 2 + [28] * last_day_count
        for queue, last_day_count in ((1, 4), (2, 5))
    }
    creation_events = [
        (queue, datetime(2023, 10, 2) + timedelta(day))
        for queue in day_offsets
        for day in day_offsets[queue]
    ]
    versions = [
        ticket(n, ts, "new", group_id=queue, created_at=ts)
        for n, (queue, ts) in enumerate(creation_events)
    ]
    assert run("volume_spikes", tickets=versions) == [
        (2, date(2023, 10, 30), 5, 1.0, 1.0, 4.0)
    ]


def test_censored_ticket_is_at_risk_on_last_observed_day(run):
    start = to_datetime("2024-01-31")
    end_times = [
        "2024-01-31T23:59:59Z",
        "2024-02-01T00:00:00Z",
        None,
        "2024-02-03T00:00:00Z",
    ]
    end_times.append("2024-01-30T00:00:00Z")
    versions = [
        ticket(n, start, end and "solved", created_at=start)
        for n, end in enumerate(end_times)
    ]
    metrics = [metric_set(n, start, end) for n, end in enumerate(end_times)]
    expected = [
        (None, 0, 4, 1, 0, 0.75),
        (None, 1, 3, 1, 1, 0.5),
        (None, 3, 1, 1, 0, 0.0),
    ]
    assert_same_rows(
        run("completion_curve", tickets=versions, metric_sets=metrics), expected
    )


def test_next_page_link_counts_as_followed_only_by_later_valid_page(run):
    def build_valid_page(number, url, next_url):
        return page(number, {"tickets": [], "next_page": next_url}, url=url)

    pages = [
        page(0, "busy", 503, "b"),
        build_valid_page(1, "a", "b"),
        page(2, "wait", 429, "b"),
    ]
    pages += [
        build_valid_page(3, "b", "b"),
        build_valid_page(4, "b", "a"),
        page(5, "{", 200, "a"),
        build_valid_page(6, "c", ""),
    ]
    expected = [
        (1, "b", "followed", 3, 1),
        (3, "b", "stuck", None, 0),
        (4, "a", "gap", None, 1),
    ]
    assert_same_rows(
        run("export_cursor_audit", pages=pages), [*expected, (6, "", "end", None, 0)]
    )


def test_queue_transfer_is_counted_in_source_and_destination(run):
    changes = [
        (0, "open", 1),
        (1, "pending", 2),
        (7, "solved", 2),
        (8, "open", 2),
        (9, "hold", 2),
    ]
    versions = [
        ticket(1, monday_plus(days=day), status, group_id=queue)
        for day, status, queue in changes
    ]
    flow_columns = (
        "opened",
        "moved_out",
        "moved_in",
        "completed",
        "reopened",
        "set_aside",
    )
    actual = run(
        "weekly_backlog_flow",
        "group_id",
        *flow_columns,
        "backlog_tickets",
        tickets=versions,
    )
    expected = [
        (1, 1, 1, 0, 0, 0, 0, 0),
        (2, 0, 0, 1, 0, 0, 0, 1),
        (2, 0, 0, 0, 1, 1, 1, 0),
    ]
    assert_same_rows(actual, expected)


def test_stale_metric_sets_include_only_tickets_reported_as_completed(run):
    current_states = {
        1: (None, "deleted"),
        2: (None, "open"),
        3: (monday_plus(days=1), "Open"),
    }
    versions = [ticket(key, MONDAY, "solved") for key in range(1, 6)]
    versions += [ticket(key, *state) for key, state in current_states.items()]
    metrics = [metric_set(key, monday_plus(hours=-2)) for key in range(1, 5)] + [
        metric_set(5, MONDAY)
    ]
    actual = run("stale_metric_sets", tickets=versions, metric_sets=metrics)
    assert actual == [(4, MONDAY, 1004, monday_plus(hours=-2), 2.0)]


def test_opt_out_applies_to_all_contacts_with_same_normalized_email(run):
    leads = audience(
        "leads", ["a@example.com", " A@example.com", None, "nobody", "b@example.com"]
    )
    leads["data"].append({"email": "B@example.com", "unsubscribed": True})
    actual = run("recipient_audit", contact_lists=[leads, audience("none", None)])
    assert_same_rows(actual, [("leads", 6, 2, 2, 1, 1), ("none", 0, 0, 0, 0, 0)])


def test_deadlines_respect_business_hours_holidays_and_daylight_saving(run):
    def filed(key, created_at, status="open", **overrides):
        return ticket(
            key, created_at, status, created_at=to_datetime(created_at), **overrides
        )

    def build_duration_metrics(key, minutes):
        duration_fields = (
            f"{name}_time_in_minutes" for name in ("reply", "full_resolution")
        )
        return metric_set(
            key, MONDAY, **dict.fromkeys(duration_fields, f'{{"calendar":{minutes}}}')
        )

    versions = [
        filed(1, "2023-12-22T12:00", "solved"),
        filed(2, "2023-10-27T14:30:00.000001", tier="enterprise", priority="urgent"),
        filed(3, "2024-01-01T15:00", "closed", group_id=81000000000),
        filed(4, "2024-01-31T23:00"),
    ]
    tables = {
        "tickets": versions,
        "metric_sets": [
            build_duration_metrics(1, 240),
            build_duration_metrics(3, -1),
            build_duration_metrics(4, 9),
        ],
    }
    columns = ("ticket_id", "target_hours", "due_at", "outcome")
    actual = run("service_target_breaches", *columns, **tables)
    expected = [
        (1, 4.0, "2023-12-22T16:00", "met"),
        (1, 24.0, "2023-12-28T12:00", "met"),
        (2, 1.0, "2023-10-30T08:30:00.000001", "overdue"),
        (2, 6.0, "2023-10-30T13:30:00.000001", "overdue"),
        (3, 4.0, "2024-01-02T18:00", "unknown"),
        (3, 24.0, "2024-01-04T22:00", "unknown"),
        (4, 4.0, "2024-02-01T12:00", "met"),
        (4, 24.0, "2024-02-05T16:00", "running"),
    ]
    assert_same_rows(
        actual,
        [
            (key, hours, to_datetime(due_at), outcome)
            for key, hours, due_at, outcome in expected
        ],
    )
