"""Tests for SLA deadlines with custom business calendars. All tickets are synthetic."""

from datetime import UTC, date, datetime, time, timedelta
from itertools import count
from zoneinfo import ZoneInfo

from tests.builders import metric_set, ticket, write_helpdesk
from tests.helpers import assert_same_rows, rows_of
from ticketloom.analytics.service_targets import (
    BusinessCalendar,
    ServiceTargets,
    service_target_breaches,
)
from ticketloom.plans import analyses, inputs

MONDAY = datetime(2024, 1, 22, 8)


def reference_deadline(calendar, start, hours):
    zone = ZoneInfo(calendar.zone)
    remaining = timedelta(hours=hours)
    local_start = start.replace(tzinfo=UTC).astimezone(zone)
    for day in (local_start.date() + timedelta(days=n) for n in count()):
        if day.weekday() > 4 or day in calendar.holidays:
            continue
        midnight = datetime.combine(day, time(), zone)
        work_start = max(local_start, midnight + timedelta(hours=calendar.opens))
        available = midnight + timedelta(hours=calendar.closes) - work_start
        if remaining <= available:
            return (work_start + remaining).astimezone(UTC).replace(tzinfo=None)
        remaining -= max(available, timedelta())


def test_per_queue_deadlines_match_reference_implementation(spark, tmp_path):
    spring_break = frozenset(date(2024, 3, day) for day in range(21, 30))
    default = BusinessCalendar("Europe/Berlin", holidays=spring_break)
    calendars = {
        1: BusinessCalendar(
            "America/New_York", 8.5, 18.25, frozenset({date(2024, 3, 11)})
        ),
        2: BusinessCalendar("Asia/Kolkata", 0, 24),
    }
    hours = {"reply": 0.1, "full_resolution": 24}
    start_times = [
        datetime(2024, 3, 1) + timedelta(hours=5 * n, microseconds=n % 5 - 2)
        for n in range(200)
    ]
    start_times.append(datetime(1969, 12, 27, 12))
    cases = list(
        enumerate((start, queue) for start in start_times for queue in (1, 2, 3, None))
    )
    versions = [
        ticket(key, ts, "new", created_at=ts, group_id=queue)
        for key, (ts, queue) in cases
    ]
    facts = inputs.load_measured_facts_without_names(
        spark, write_helpdesk(tmp_path, tickets=versions)
    )
    result_df = service_target_breaches(
        facts, ServiceTargets(hours), default, calendars, MONDAY
    )
    expected = [
        (
            key,
            target,
            reference_deadline(calendars.get(queue, default), start, hours[target]),
        )
        for key, (start, queue) in cases
        for target in hours
    ]
    assert_same_rows(
        rows_of(result_df.select("ticket_id", "target", "due_at")), expected
    )


def test_handles_missing_duplicate_and_malformed_values(spark, tmp_path):
    def get_outcomes(name, **tables):
        df = analyses.service_target_breaches(
            spark, write_helpdesk(tmp_path / name, **tables)
        )
        return rows_of(
            df.select("ticket_id", "target_hours", "taken_minutes", "outcome")
        )

    def make_metrics(key, reply, resolution):
        return metric_set(
            key,
            MONDAY,
            reply_time_in_minutes=reply,
            full_resolution_time_in_minutes=resolution,
        )

    statuses = {1: "solved", 2: "open", None: None}
    versions = [
        ticket(key, None, status, created_at=MONDAY) for key, status in statuses.items()
    ]
    versions.append(ticket(3, MONDAY, "open"))
    # The truncated JSON is synthetic test data.
    metrics = [
        make_metrics(1, '{"calendar":0}', '{"calendar":-1}'),
        make_metrics(2, '{"calendar":', '{"calendar":5}'),
    ]
    expected = [(1, 4.0, 0.0, "met"), (1, 24.0, None, "unknown")]
    expected += [
        (key, hours, None, "overdue") for key in (2, None) for hours in (4.0, 24.0)
    ]
    assert_same_rows(
        get_outcomes("odd", tickets=versions * 2, metric_sets=metrics * 2), expected
    )
    assert get_outcomes("empty") == []


def test_expensive_expressions_are_not_recomputed(spark, tmp_path, capsys):
    analyses.service_target_breaches(spark, write_helpdesk(tmp_path)).explain()
    plan = capsys.readouterr().out
    # Each of the two calendars converts to local time and back.
    assert plan.count("convert_timezone(") == 4
    assert plan.count("regexp_extract_all(reply_time_in_minutes") == 1
