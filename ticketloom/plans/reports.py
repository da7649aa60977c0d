"""Queries that build the weekly report, its emails and its history from the change logs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.functions.clock import in_window
from ticketloom.functions.ticket_fields import is_backlog
from ticketloom.jobs import reporting
from ticketloom.operators import mail, scorecards
from ticketloom.plans import inputs
from ticketloom.sources.exports import snapshot_facts
from ticketloom.sources.logs import read_contact_lists

REPLAY_END = datetime(2024, 1, 17, 12, 30)


def weekly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the formatted, numbered rows of the group and agent tables."""
    return reporting.weekly_report(
        inputs.load_facts(spark, folder), inputs.REPORT_END
    ).rows()


def report_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tickets in scope for the report, with flags showing why each is included."""
    measures_df = inputs.load_measured_facts_without_names(spark, folder)
    return scorecards.report_scope(measures_df, inputs.REPORT_END).select(
        "ticket_id",
        "status",
        "solved_at",
        in_window(F.col("solved_at"), inputs.REPORT_END).alias("in_period"),
        "completed",
        is_backlog(F.col("status")).alias("backlog"),
    )


def agent_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly metrics per agent name, including those omitted from the email."""
    return scorecards.agent_scorecard(inputs.load_report_scope(spark, folder))


def group_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly metrics per assignee group (bot or team)."""
    return scorecards.group_scorecard(inputs.load_report_scope(spark, folder))


def facts_snapshot_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the facts, then compute both scorecards for an earlier period from the snapshot."""
    path = inputs.new_output_folder(spark, "snapshot")
    snapshot_facts(inputs.load_facts(spark, folder), path)
    return reporting.replay_report(spark, path, REPLAY_END).cards


def weekly_scorecard_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the agent scorecard for every past week and return the history table."""
    period_ends = reporting.get_period_ends(inputs.FIRST_REPORT_END, inputs.REPORT_END)
    root = inputs.new_output_folder(spark, "history")
    return reporting.backfill_scorecards(
        inputs.load_facts(spark, folder), root, period_ends
    )


def weekly_mail_per_organization(spark: SparkSession, folder: str) -> DataFrame:
    """Queue a report per customer audience, scoped to its own tickets, and return the outbox."""
    messages_df = reporting.queue_organization_mail(
        inputs.load_facts(spark, folder),
        read_contact_lists(spark, folder),
        inputs.new_output_folder(spark, "mail"),
        as_of=inputs.REPORT_END,
        sender=inputs.SENDER,
    )
    header_cols = ("audience_id", "organization_id", "recipients", "subject")
    count_cols = ("solved_tickets", "backlog_tickets", "agent_rows")
    return messages_df.select(*header_cols, *count_cols, "html")


def scorecard_html_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Render the weekly agent scorecard as one HTML table per queue."""
    scorecard_df = scorecards.agent_scorecard(
        inputs.load_report_scope(spark, folder), ["group_id"]
    )
    return mail.agent_tables(scorecard_df, ["group_id"])


def recipient_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the email addresses and recipient count for each audience."""
    recipient_count = F.size("recipients").cast("bigint").alias("recipient_count")
    recipients_df = mail.recipient_lists(read_contact_lists(spark, folder))
    return recipients_df.select("audience_id", "recipients", recipient_count)
