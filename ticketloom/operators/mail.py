"""Builders for report emails. Delivery is handled by the outbox consumer."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.clock import window_bounds
from ticketloom.functions.formatting import html_rows, html_table, period_labels
from ticketloom.operators.display import (
    AGENT_COLUMNS,
    GROUP_COLUMNS,
    LABELS,
    format_measures,
)
from ticketloom.operators.scorecards import AGENT_SECTION, GROUP_SECTION
from ticketloom.operators.skew import skew_join

_HTML_TEMPLATE = """<!DOCTYPE html>
<html>
<head>
<meta charset="utf-8">
<style>
body { font: 14px sans-serif; }
.table { border-collapse: collapse; }
.table th, .table td { border-bottom: 1px solid silver; padding: 4px 12px; text-align: left; }
.table-striped tbody tr:nth-child(odd) { background: whitesmoke; }
</style>
</head>
<body>
<p>Support results for %s.</p>
<h2>By team</h2>
%s
<h2>By agent</h2>
%s
</body>
</html>
"""


def recipient_lists(contact_lists: DataFrame) -> DataFrame:
    """Replace each audience's contacts with `recipients`: their emails, unmodified and in order."""
    emails = F.coalesce(F.col("data.email"), F.array().cast("array<string>"))
    return contact_lists.withColumn("recipients", emails).drop("data")


def agent_tables(agent_scorecards: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Render one HTML table per `group_by` key, with its agent names and total solved tickets."""
    rows = html_rows(AGENT_COLUMNS, order_by="name")
    return (
        format_measures(agent_scorecards)
        .groupBy(*group_by)
        .agg(
            F.sort_array(F.collect_list("name")).alias("names"),
            F.sum("solved_tickets").alias("solved_tickets"),
            _render_table(AGENT_COLUMNS, rows).alias("html"),
        )
    )


def weekly_message(
    scorecards: DataFrame,
    audience: DataFrame,
    sender: str,
    as_of: datetime,
    days: int = 7,
) -> DataFrame:
    """Build exactly one message from `both_scorecards` output.

    `audience` must hold at most one contact list; if it is empty, the message has no recipients.
    """
    emails = recipient_lists(audience).select("recipients").scalar()
    recipients = F.coalesce(emails, F.array().cast("array<string>"))
    return _compose(
        _aggregate_report_rows(scorecards, []).withColumn("recipients", recipients),
        sender,
        as_of,
        days,
    )


def organization_messages(
    scorecards: DataFrame,
    contact_lists: DataFrame,
    sender: str,
    as_of: datetime,
    days: int = 7,
) -> DataFrame:
    """Build one message per non-empty customer audience from per-organization `both_scorecards`.

    An organization without scorecard rows still gets its message, with empty tables.
    """
    audiences = recipient_lists(contact_lists).where(
        F.col("organization_id").isNotNull() & (F.size("recipients") > 0)
    )
    reports = _aggregate_report_rows(scorecards, ["organization_id"])
    joined = skew_join(
        audiences, reports, ["organization_id"], ["audience_id"], shaped_like=audiences
    )
    return _compose(joined, sender, as_of, days)


def _aggregate_report_rows(scorecards: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Aggregate scorecards to one row per report, with its HTML table rows and control totals."""
    is_group = F.col("section") == GROUP_SECTION
    is_agent = F.col("section") == AGENT_SECTION
    return (
        format_measures(scorecards)
        .groupBy(*group_by)
        .agg(
            html_rows(["label", *GROUP_COLUMNS[1:]], "label", is_group).alias(
                "group_markup"
            ),
            html_rows(["label", *AGENT_COLUMNS[1:]], "label", is_agent).alias(
                "agent_markup"
            ),
            F.count_if(is_group).alias("group_rows"),
            F.count_if(is_agent).alias("agent_rows"),
            F.sum(F.when(is_group, F.col("solved_tickets"))).alias("solved_tickets"),
            F.sum("backlog_tickets").alias("backlog_tickets"),
        )
    )


def _compose(reports: DataFrame, sender: str, as_of: datetime, days: int) -> DataFrame:
    start, end = window_bounds(as_of, days)
    subject, period = period_labels(start, end)
    group_table = _render_table(GROUP_COLUMNS, F.col("group_markup"))
    agent_table = _render_table(AGENT_COLUMNS, F.col("agent_markup"))
    total_columns = ("group_rows", "agent_rows", "solved_tickets", "backlog_tickets")
    return reports.withColumns(
        {
            "report_end": end,
            "sender": F.lit(sender),
            "subject": subject,
            "html": F.format_string(_HTML_TEMPLATE, period, group_table, agent_table),
            **{column: F.coalesce(column, F.lit(0)) for column in total_columns},
        }
    ).drop("group_markup", "agent_markup")


def _render_table(columns: Sequence[str], rows: Column) -> Column:
    return html_table([LABELS[column] for column in columns], rows)
