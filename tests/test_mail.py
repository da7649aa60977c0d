"""Validate each HTML query against the SQL weekly report filtered to the same tickets."""

import pytest

from tests.awkward_helpdesk import write_edge_case_helpdesk
from tests.helpers import (
    LARGE_DATA_CONF,
    QueryResults,
    parse_html_tables,
    run_sql,
    settings,
)
from ticketloom import export_to_ticket_facts, weekly_report
from ticketloom.plans import inputs
from ticketloom.plans.catalog import all_sql_statements
from ticketloom.sources.logs import read_export_pages

HTML_QUERIES = (
    "export_to_weekly_mail",
    "weekly_mail_per_organization",
    "scorecard_html_tables",
    "html_table",
    "report_outbox",
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    input_dir = write_edge_case_helpdesk(tmp_path_factory.mktemp("mail"), seed=1)
    with settings(spark, LARGE_DATA_CONF):
        return QueryResults(spark, input_dir, HTML_QUERIES)


def cells(values):
    return ["" if value is None else str(value) for value in values]


def parse_table_bodies(html):
    return [table[1:] for table in parse_html_tables(html)]


def expected_report_rows(results, predicate):
    """Return the expected group and agent table rows for facts matching a SQL predicate."""
    from_clause = "FROM facts_with_deleted WHERE"
    query = all_sql_statements()["weekly_report"]
    assert from_clause in query
    _, rows = run_sql(
        results.folder, query.replace(from_clause, f"{from_clause} {predicate} AND")
    )
    return [
        sorted(cells([row[1], *row[3:]]) for row in rows if row[0] == "group"),
        sorted(cells([row[1], row[3], *row[7:]]) for row in rows if row[0] == "agent"),
    ]


def test_audience_report_is_scoped_to_its_organization(results):
    rows = results.rows("weekly_mail_per_organization")
    messages = {message.audience_id: message for message in rows}
    assert len(rows) == len(messages)
    assert set(messages) == {
        "null-contact",
        "no-tickets",
        *(f"list-{n}" for n in range(26)),
    }
    assert messages["null-contact"].recipients == [None]
    org_ids = {message.organization_id for message in rows}
    reports = {
        key: expected_report_rows(results, f"organization_id = {key}")
        for key in org_ids
    }
    for message in rows:
        groups, agents = reports[message.organization_id]
        assert parse_table_bodies(message.html) == [groups, agents]
        assert message.agent_rows == len(agents)
        assert message.solved_tickets == sum(int(row[1]) for row in groups)
        assert message.backlog_tickets == sum(int(row[2]) for row in groups)


def test_renders_one_agent_table_per_queue(results):
    tables = results.rows("scorecard_html_tables")
    assert {table.group_id for table in tables} == {None, 1, 2, 3}
    [message] = results.rows("report_outbox")
    for table in tables:
        _, agents = expected_report_rows(
            results, f"group_id IS NOT DISTINCT FROM {table.group_id or 'NULL'}"
        )
        assert parse_html_tables(table.html) == [
            [parse_html_tables(message.html)[1][0], *agents]
        ]
        assert table.names == [row[0] for row in agents]
        assert table.solved_tickets == sum(int(row[1]) for row in agents)


def test_renders_one_agent_table_per_channel(results):
    tables = dict(results.rows("html_table"))
    assert set(tables) == {None, "web", "Web", "chat"}
    assert (
        parse_table_bodies(tables["Web"])
        == expected_report_rows(results, "channel = 'Web'")[1:]
    )


def test_outbox_message_covers_all_tickets(results):
    [message] = results.rows("report_outbox")
    assert parse_table_bodies(message.html) == expected_report_rows(results, "true")


def test_export_to_weekly_mail_end_to_end(spark, results, tmp_path):
    [message] = results.rows("export_to_weekly_mail")
    facts = export_to_ticket_facts(
        read_export_pages(spark, results.folder), str(tmp_path)
    )
    tables = weekly_report(facts, inputs.REPORT_END).tables()
    groups, agents = ([table.columns, *map(cells, table.collect())] for table in tables)
    assert parse_html_tables(message.html) == [groups, agents]
    assert (message.group_rows, message.agent_rows) == (2, len(agents) - 1)
    assert message.recipients == [
        "b@example.com",
        None,
        " A@example.com",
        "b@example.com",
    ]
    assert message.subject == "Support Team Metrics (2024-01-22 - 2024-01-29)"
