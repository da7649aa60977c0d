"""Reconciliation and data quality queries for the report and its source logs."""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.analytics import audits
from ticketloom.operators.facts import ticket_facts
from ticketloom.plans import inputs
from ticketloom.sources.logs import read_contact_lists, read_logs


def report_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Show where each ticket appears in the weekly report, or why it is excluded."""
    return audits.report_reconciliation(read_logs(spark, folder), inputs.REPORT_END)


def report_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare last week's agent scorecard as sent with its restatement from current data."""
    return audits.report_restatement(
        read_logs(spark, folder), inputs.PREVIOUS_REPORT_END
    )


def facts_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the changes to the facts between the last two weekly runs."""
    logs = read_logs(spark, folder)
    cutoffs = (inputs.PREVIOUS_REPORT_END, inputs.REPORT_END)
    return audits.facts_change_feed(
        *(ticket_facts(logs.fetched_by(cutoff)) for cutoff in cutoffs)
    )


def log_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicates, null or tied timestamps, and late-arriving records per log and day."""
    return audits.log_quality_audit(read_logs(spark, folder))


def broken_references(spark: SparkSession, folder: str) -> DataFrame:
    """List the users, tickets and metric sets to refetch because of broken references."""
    return audits.broken_references(read_logs(spark, folder))


def stale_metric_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find completed tickets that the report misclassifies because their metric set is stale."""
    return audits.stale_metric_sets(read_logs(spark, folder))


def recipient_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find invalid, unsubscribed and duplicate email recipients for each audience."""
    return audits.recipient_audit(read_contact_lists(spark, folder))
