"""Test the weekly report and email against hand-computed results. All test data is fictional."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import audience, metric_set, ticket, user, write_helpdesk
from tests.helpers import assert_same_rows, parse_html_tables, rows_of
from ticketloom import (
    ReportConfig,
    Store,
    read_logs,
    ticket_facts,
    ticket_measures,
    weekly_report,
)
from ticketloom.jobs import reporting
from ticketloom.operators import display, scorecards
from ticketloom.sources.exports import snapshot_facts
from ticketloom.sources.logs import read_contact_lists

END = datetime(2024, 1, 15)
EARLIER_END = datetime(2024, 1, 8)
EMAILS = ["a@example.com", None, "b@example.com", "a@example.com"]
UNRATED = "Not Rated"

USERS = [
    user(1, "2024-01-02", "Ann"),
    user(1, "2024-01-01", "Ann Old"),
    user(2, "2024-01-01", "Bo"),
    user(3, "2024-01-01", "Bo"),
    user(9, "2024-01-01", "Bot"),
]
TICKETS = [
    ticket(101, "2024-01-07", "open", 1, "unoffered", "enterprise"),
    ticket(101, "2024-01-08", "solved", 1, "good", "enterprise"),
    ticket(102, "2024-01-15", "closed", 1, "bad", "teams"),
    ticket(103, "2024-01-10", "solved", 1, "offered"),
    ticket(104, "2024-01-08", "solved", 1, "good", "teams"),
    ticket(105, "2024-01-11", "solved", 2, "unoffered", "teams"),
    ticket(106, "2024-01-11", "open", 3, None, "pro"),
    ticket(106, "2024-01-11", "solved", 3, None, "pro"),
    ticket(107, "2024-01-12", "solved", None, "good", "enterprise"),
    ticket(108, "2024-01-12", "solved", 1, "good", "teams"),
    ticket(109, "2024-01-13", "open", 1, "bad", "teams"),
    ticket(110, "2024-01-01", "pending", 77),
    ticket(111, "2024-01-13", "new"),
    ticket(112, "2024-01-13", "hold", 2),
    ticket(113, "2024-01-13", "open", 9),
    ticket(114, "2024-01-13", None, 1),
    ticket(115, "2024-01-16", "solved", 2, "good", "teams"),
]
METRIC_SETS = [
    metric_set(101, "2024-01-07", None, 0),
    metric_set(101, "2024-01-08", "2024-01-08T00:00:00Z", 1, 30),
    metric_set(102, "2024-01-15", "2024-01-15T00:00:00-08:00", 3, 90),
    metric_set(103, "2024-01-10", "2024-01-10T00:00:00Z"),
    metric_set(104, "2024-01-08", "2024-01-07T23:59:59Z", 1, 600),
    metric_set(105, "2024-01-11", "2024-01-11T00:00:00Z", 1, 15),
    metric_set(106, "2024-01-11", "2024-01-11T00:00:00Z", 0, 0),
    metric_set(107, "2024-01-12", "2024-01-12T00:00:00Z", 1, 120),
    metric_set(109, "2024-01-13", "2024-01-12T00:00:00Z", 2, 600),
    metric_set(115, "2024-01-16", "2024-01-15T00:00:01Z", 1, 600),
]

SHARED_HEADINGS = ["Enterprise Tickets", "Teams Tickets", "Good Ratings", "Bad Ratings"]
SHARED_HEADINGS += [
    "Satisfaction %",
    "% of One-Touch Tickets",
    "Avg First Reply Time (hrs)",
]
GROUP_TABLE = [
    ["Team", "Solved Tickets", "Backlog Tickets", "Open Tickets", "Pending Tickets"]
    + SHARED_HEADINGS,
    ["Bot", 0, 1, 1, 0, None, None, None, None, UNRATED, UNRATED, UNRATED],
    ["Support Team", 6, 2, 1, 1, 2, 2, 2, 1, "66.67%", "50.00%", "0.85"],
]
AGENT_TABLE = [
    ["Agent Name", "Solved Tickets", *SHARED_HEADINGS],
    ["Ann", 3, 1, 1, 1, 1, "50.00%", "33.33%", "1.00"],
    ["Bo", 2, 0, 1, 0, 0, UNRATED, "50.00%", "0.12"],
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_helpdesk(
        tmp_path_factory.mktemp("week"),
        tickets=TICKETS,
        metric_sets=METRIC_SETS,
        users=USERS,
        contact_lists=[audience("leads", EMAILS)],
    )


@pytest.fixture(scope="module")
def facts(spark, folder):
    return snapshot_facts(ticket_facts(read_logs(spark, folder)), f"{folder}/snapshot")


def queue_mail(facts, folder, store_root, as_of=END, audience_id="leads"):
    lists = read_contact_lists(facts.sparkSession, folder)
    return reporting.queue_weekly_mail(
        facts,
        lists,
        str(store_root),
        as_of=as_of,
        sender="desk@example.com",
        audience_id=audience_id,
    )


def test_scope_includes_period_boundaries_and_all_unfinished_tickets(facts):
    scoped = scorecards.report_scope(ticket_measures(facts), END)
    assert {row.ticket_id for row in scoped.collect()} == set(range(101, 116)) - {
        104,
        108,
        115,
    }


def test_display_tables_match_expected_labels_order_and_values(facts):
    actual = [
        [t.columns, *map(list, t.collect())] for t in weekly_report(facts, END).tables()
    ]
    assert actual == [GROUP_TABLE, AGENT_TABLE]


def test_hidden_measures(facts):
    cards = display.format_measures(weekly_report(facts, END).cards)
    assert_same_rows(
        rows_of(cards.select("label", *display.HIDDEN_COLUMNS)),
        [
            ("Ann", "66.67%", "3.00", "4.00", "5.00"),
            ("Bo", UNRATED, "0.38", "0.50", "0.62"),
            ("Bot", UNRATED, UNRATED, UNRATED, UNRATED),
            ("Support Team", "75.00%", "2.55", "3.40", "4.25"),
        ],
    )


def test_period_bot_and_tier_field_are_configurable(facts):
    config = ReportConfig(days=4, bot_name="Bo", team_name="People", tier_field_id=1)
    groups = weekly_report(facts, END, config).cards.where("section = 'group'")
    actual = groups.select(
        "label", "solved_tickets", "backlog_tickets", "teams_tickets"
    )
    assert_same_rows(rows_of(actual), [("Bo", 2, 0, 0), ("People", 2, 3, 0)])


def test_strict_mode_raises_on_unparseable_solved_at(facts):
    malformed = F.when(F.col("ticket_id") == 109, "soon").otherwise(F.col("solved_at"))
    facts = facts.withColumn("solved_at", malformed)
    assert weekly_report(facts, END).rows().count() == 4
    with pytest.raises(PySparkException, match="unreadable timestamp: soon"):
        weekly_report(facts, END, ReportConfig(strict=True)).rows().collect()


def test_replay_reads_only_the_snapshot(spark, facts, folder):
    replayed = reporting.replay_report(spark, f"{folder}/snapshot", END).cards
    assert all("/snapshot/" in file for file in replayed.inputFiles())
    expected = weekly_report(ticket_facts(read_logs(spark, folder)), END).cards
    assert_same_rows(rows_of(replayed), rows_of(expected))


def test_message_contains_period_tables_and_unmodified_recipients(
    facts, folder, tmp_path
):
    [message] = queue_mail(facts, folder, tmp_path).collect()
    assert message.subject == "Support Team Metrics (2024-01-08 - 2024-01-15)"
    assert (message.sender, message.recipients) == ("desk@example.com", EMAILS)
    assert message.html.index("2024-01-08 to 2024-01-15") < message.html.index("<table")
    assert parse_html_tables(message.html) == [
        [["" if cell is None else str(cell) for cell in row] for row in table]
        for table in (GROUP_TABLE, AGENT_TABLE)
    ]
    assert (message.group_rows, message.agent_rows) == (2, 2)
    assert (message.solved_tickets, message.backlog_tickets) == (6, 3)


def test_outbox_keeps_one_message_per_report_end(spark, facts, folder, tmp_path):
    subsecond_end = datetime(2024, 1, 9, 12, 30, 0, 250000)
    for as_of in (subsecond_end, END, subsecond_end):
        queue_mail(facts, folder, tmp_path, as_of)
    queue_mail(facts, folder, tmp_path, END, audience_id="unknown")
    outbox = Store(spark, str(tmp_path)).read(reporting.OUTBOX_TABLE)
    stored = rows_of(outbox.select("report_end", "recipients"))
    assert_same_rows(stored, [(subsecond_end, EMAILS), (END, [])])


def test_backfill_resumes_and_reruns_individual_weeks(facts, tmp_path):
    def run_backfill(df, report_ends, **options):
        history = reporting.backfill_scorecards(
            df, str(tmp_path), report_ends, **options
        )
        return rows_of(history.select("report_end", "name", "solved_tickets"))

    first_week = [(EARLIER_END, "Ann", 2)]
    assert run_backfill(facts, [EARLIER_END]) == first_week

    resumed = run_backfill(facts.where("ticket_id <> 104"), [EARLIER_END, END])
    assert_same_rows(resumed, [*first_week, (END, "Ann", 3), (END, "Bo", 2)])

    rerun = run_backfill(facts.where("name = 'Bo'"), [END], rerun=True)
    assert_same_rows(rerun, [*first_week, (END, "Bo", 2)])
    assert run_backfill(facts.where("name = 'Bot'"), [END], rerun=True) == first_week
