"""Queries that start from raw export pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.analytics import export_audits
from ticketloom.config import ENTITY_KEYS
from ticketloom.jobs import ingest, reporting
from ticketloom.operators.facts import ticket_measures
from ticketloom.operators.members import member_values
from ticketloom.operators.versions import append_batches
from ticketloom.plans import inputs
from ticketloom.sources.exports import read_snapshot
from ticketloom.sources.landing import scan_contact_lists
from ticketloom.sources.schemas import DEFAULT_SCHEMA


def export_page_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's validation result and record counts, quarantining invalid pages."""
    root = inputs.new_output_folder(spark, "validation")
    return ingest.validate_pages(inputs.pages(spark, folder), root).select(
        "page_no",
        "verdict",
        "ticket_records",
        "user_records",
        "metric_records",
        "next_page",
    )


def export_records(spark: SparkSession, folder: str) -> DataFrame:
    """Load the pages into the three entity tables and return every ingested record."""
    root = inputs.new_output_folder(spark, "records")
    store = ingest.load_export_records(
        inputs.pages(spark, folder), root, load_id="initial"
    )
    entity_dfs = [
        store.read(entity).withColumns(
            {"entity": F.lit(entity), "record_key": F.col(key)}
        )
        for entity, key in ENTITY_KEYS.items()
    ]
    return append_batches(*entity_dfs).select(
        "page_no",
        "entity",
        "record_no",
        "record_key",
        "updated_at",
        "status",
        "name",
        "replies",
    )


def export_to_ticket_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Land the pages, build and store the facts, and return them with rating, tier and reply time."""
    root = inputs.new_output_folder(spark, "helpdesk")
    facts_df = ingest.export_to_ticket_facts(
        inputs.land_and_read_pages(spark, folder), root
    )
    return ticket_measures(
        facts_df.withColumn("solved_text", F.col("solved_at"))
    ).select(
        "ticket_id",
        "updated_at",
        "status",
        "assignee_id",
        "name",
        "metric_id",
        F.col("solved_text").alias("solved_at"),
        "replies",
        "score",
        "tier",
        "reply_hours",
    )


def facts_with_all_members(spark: SparkSession, folder: str) -> DataFrame:
    """Store, export and snapshot the facts with all JSON fields, and return the snapshot's values."""
    root = inputs.new_output_folder(spark, "helpdesk")
    ingest.export_to_ticket_facts(
        inputs.pages(spark, folder),
        f"{root}/store",
        csv_path=f"{root}/export",
        snapshot_path=f"{root}/snapshot",
        schema=DEFAULT_SCHEMA.with_all_members(),
    )
    return member_values(read_snapshot(spark, f"{root}/snapshot"))


def export_to_weekly_mail(spark: SparkSession, folder: str) -> DataFrame:
    """Run the weekly pipeline end to end, from landed pages and contacts to one outbox message."""
    message_df = reporting.export_to_weekly_mail(
        inputs.land_and_read_pages(spark, folder),
        scan_contact_lists(spark, inputs.land_contacts(spark, folder)),
        inputs.new_output_folder(spark, "helpdesk"),
        as_of=inputs.REPORT_END,
        sender=inputs.SENDER,
        audience_id=inputs.AUDIENCE_ID,
    )
    count_cols = ("group_rows", "agent_rows", "solved_tickets", "backlog_tickets")
    return message_df.select("sender", "recipients", "subject", "html", *count_cols)


def export_cursor_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report where cursor pagination ended, stalled or broke."""
    return export_audits.export_cursor_audit(inputs.pages(spark, folder))


def export_field_census(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields and JSON types in export records to detect schema drift."""
    return export_audits.profile_export_fields(inputs.pages(spark, folder))
