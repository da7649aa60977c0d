"""Shared constants and input loaders for the predefined queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ticketloom.operators import facts
from ticketloom.operators.pages import repartition_pages
from ticketloom.operators.scorecards import report_scope
from ticketloom.sources import landing
from ticketloom.sources.logs import (
    read_contact_lists,
    read_export_pages,
    read_log,
    read_logs,
)
from ticketloom.sources.scratch import Scratch

FIRST_DAY = date(2023, 10, 2)
LAST_DAY = date(2024, 1, 31)
HISTORY_END = datetime(2024, 2, 1)
FIRST_REPORT_END = datetime(2023, 10, 9)
PREVIOUS_REPORT_END = datetime(2024, 1, 22)
REPORT_END = datetime(2024, 1, 29)

# 2024-01-15 00:00:00 UTC in epoch seconds, as expected by the export endpoint.
REFRESH_START_TIME = 1705276800

SENDER = "reports@helpdesk.example"
AUDIENCE_ID = "support-weekly"


def new_output_folder(spark: SparkSession, name: str) -> str:
    """Return a new job output path in the shared scratch space."""
    return Scratch(spark, "query").path(name)


def read_ticket_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read all ticket versions from the change log."""
    return read_log(spark, folder, "tickets")


def names(spark: SparkSession, folder: str) -> DataFrame:
    """Load the current name of each user."""
    return facts.user_names(read_log(spark, folder, "users"))


def tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Load the current tickets without joining lookup tables."""
    return facts.current_tickets(read_ticket_log(spark, folder))


def load_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the current tickets joined with metric sets and assignee names."""
    return facts.ticket_facts(read_logs(spark, folder))


def load_measured_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the output of `load_facts` with derived measure columns."""
    return facts.ticket_measures(load_facts(spark, folder))


def load_measured_facts_without_names(spark: SparkSession, folder: str) -> DataFrame:
    """Load facts like `load_measured_facts`, but skip reading and joining the users."""
    metric_log_df = read_log(spark, folder, "metric_sets")
    return facts.ticket_measures(
        facts.join_metrics(tickets(spark, folder), metric_log_df)
    )


def load_report_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `load_measured_facts` rows in scope for the report ending at `REPORT_END`."""
    return report_scope(load_measured_facts(spark, folder), REPORT_END)


def pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored export pages and repartition them for parsing."""
    return repartition_pages(read_export_pages(spark, folder))


def land_and_read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the export pages to a landing zone as JSON and read them back."""
    landing_path = new_output_folder(spark, "landed_pages")
    landing.write_landing_json(pages(spark, folder), landing_path)
    return landing.scan_export_pages(spark, landing_path)


def land_contacts(spark: SparkSession, folder: str) -> str:
    """Write the contact lists to a landing zone as JSON and return its path."""
    landing_path = new_output_folder(spark, "landed_contacts")
    landing.write_landing_json(read_contact_lists(spark, folder), landing_path)
    return landing_path
