"""Queries that build, store and maintain the ticket facts from the change logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.config import DURATIONS, ENTITY_KEYS
from ticketloom.jobs import erasure, maintenance
from ticketloom.operators import facts
from ticketloom.operators.versions import append_batches
from ticketloom.plans import inputs
from ticketloom.sources.exports import read_facts_csv, write_facts_csv
from ticketloom.sources.logs import read_logs

_CORE_FACT_COLUMNS = (
    "ticket_id",
    "updated_at",
    "status",
    "assignee_id",
    "name",
    "metric_id",
    "metric_updated_at",
    "solved_at",
    "replies",
)


def ticket_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the denormalized fact table used by all reports, with one current row per ticket."""
    return inputs.load_facts(spark, folder)


def ticket_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticket's solve time, rating, tier, business hours and assignee group."""
    hour_cols = [f"{duration}_hours" for duration in DURATIONS]
    measure_cols = [
        "solved_at",
        "score",
        "tier",
        *hour_cols,
        "assignee_group",
        "completed",
    ]
    return inputs.load_measured_facts(spark, folder).select(
        "ticket_id", "status", "name", "replies", *measure_cols
    )


def custom_field_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the custom fields of all current tickets in long format."""
    return facts.custom_field_values(inputs.tickets(spark, folder))


def facts_since_start_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return facts for tickets updated since the refresh start time."""
    logs = read_logs(spark, folder)
    return facts.ticket_facts(logs, inputs.REFRESH_START_TIME).select(
        *_CORE_FACT_COLUMNS
    )


def facts_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the facts as CSV and read them back."""
    path = inputs.new_output_folder(spark, "export")
    write_facts_csv(inputs.load_facts(spark, folder), path)
    return read_facts_csv(spark, path)


def facts_incremental_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the logs into a stored fact table in monthly batches and return the table."""
    root = inputs.new_output_folder(spark, "facts")
    return maintenance.apply_monthly_loads(read_logs(spark, folder), root).select(
        *_CORE_FACT_COLUMNS
    )


def compact_version_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the three logs to the latest version per key and return the retained records."""
    root = inputs.new_output_folder(spark, "compacted")
    store = maintenance.compact_logs(read_logs(spark, folder), root)
    compacted_dfs = [
        store.read(entity).withColumns(
            {"entity": F.lit(entity), "record_key": F.col(key)}
        )
        for entity, key in ENTITY_KEYS.items()
    ]
    return append_batches(*compacted_dfs).select(
        "entity", "record_key", "seq", "updated_at", "rows_dropped"
    )


def requester_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the ticket and user logs with disabled customers' PII erased, and audit the copies."""
    logs = read_logs(spark, folder)
    root = inputs.new_output_folder(spark, "erased")
    return erasure.erasure_audit(
        erasure.erase_requesters(logs.tickets, logs.users, root)
    )
