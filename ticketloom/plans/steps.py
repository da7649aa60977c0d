"""Standalone queries for each weekly pipeline step, used to trace a metric back to its source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.config import DURATIONS, ENTITY_KEYS
from ticketloom.functions import clock, formatting, measures, ticket_fields
from ticketloom.jobs.reporting import queue_weekly_mail
from ticketloom.operators import display, facts, mail, pages, scorecards, versions
from ticketloom.plans import inputs
from ticketloom.sources import exports, landing
from ticketloom.sources.logs import read_contact_lists, read_log
from ticketloom.sources.schemas import DEFAULT_SCHEMA
from ticketloom.sources.scratch import materialize

_TICKET_STATE_COLUMNS = ("id", "updated_at", "status", "assignee_id")


def scan_export_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the export pages as read from the landing zone."""
    return inputs.land_and_read_pages(spark, folder)


def unnest_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the page number, position and ID of each ticket, user and metric set record."""
    validated_df = materialize(pages.judge_pages(inputs.pages(spark, folder)))
    entity_dfs = [
        pages.unnest_entities(validated_df, entity).withColumn("entity", F.lit(entity))
        for entity in ENTITY_KEYS
    ]
    return versions.append_batches(*entity_dfs).select(
        "page_no", "entity", "record_no", "record.id"
    )


def records_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Parse semi-structured tickets, users and metric sets into columns, with nested fields as JSON."""
    parsed_df = materialize(pages.parse_pages(inputs.pages(spark, folder)))
    entity_dfs = [
        pages.entity_table(parsed_df, entity).select(F.lit(entity).alias("entity"), "*")
        for entity in ENTITY_KEYS
    ]
    return versions.append_batches(*entity_dfs)


def append_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Union the ticket versions from the log and the export pages, keeping duplicates."""
    schema = DEFAULT_SCHEMA.without_free_text()
    parsed_df = pages.parse_pages(inputs.pages(spark, folder), schema)
    batch_dfs = inputs.read_ticket_log(spark, folder), pages.entity_table(
        parsed_df, "tickets", schema
    )
    return versions.append_batches(*batch_dfs).select(
        "seq", "page_no", "record_no", *_TICKET_STATE_COLUMNS
    )


def updated_since(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ticket versions read by an incremental refresh."""
    updated_df = versions.updated_since(
        inputs.read_ticket_log(spark, folder), inputs.REFRESH_START_TIME
    )
    return updated_df.select("seq", *_TICKET_STATE_COLUMNS)


def drop_free_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ticket log without customer-written free text."""
    return versions.drop_free_text(inputs.read_ticket_log(spark, folder))


def latest_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each ticket, including deleted tickets."""
    return versions.latest_tickets(drop_free_text(spark, folder))


def latest_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each user."""
    return versions.latest_users(read_log(spark, folder, "users"))


def latest_metric_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest metric set for each ticket."""
    return versions.latest_metric_sets(read_log(spark, folder, "metric_sets"))


def exclude_deleted(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each ticket, excluding deleted tickets."""
    return versions.exclude_deleted(latest_tickets(spark, folder)).select(
        "seq", *_TICKET_STATE_COLUMNS
    )


def user_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current name of each user."""
    return inputs.names(spark, folder)


def join_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Join the current tickets with their metric sets."""
    metric_log_df = read_log(spark, folder, "metric_sets")
    return facts.join_metrics(inputs.tickets(spark, folder), metric_log_df).select(
        "ticket_id",
        "updated_at",
        "metric_id",
        "metric_updated_at",
        "solved_at",
        "replies",
    )


def join_assignee(spark: SparkSession, folder: str) -> DataFrame:
    """Join the current tickets with their assignee names."""
    tickets_df = inputs.tickets(spark, folder)
    log_df = inputs.read_ticket_log(spark, folder)
    joined_df = facts.join_assignee(
        tickets_df, inputs.names(spark, folder), shaped_like=log_df
    )
    return joined_df.select("ticket_id", "assignee_id", "name")


def assignee_group(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticket's assignee group (bot or team)."""
    group_col = ticket_fields.assignee_group(F.col("name")).alias("assignee_group")
    return join_assignee(spark, folder).select("ticket_id", "name", group_col)


def parse_wall_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw and parsed solve timestamp of each metric record."""
    wall_clock_col = clock.parse_wall_clock(F.col("solved_at")).alias("wall_clock")
    return read_log(spark, folder, "metric_sets").select(
        "seq", "solved_at", wall_clock_col
    )


def satisfaction_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw satisfaction rating and parsed score of each ticket version."""
    measures_df = facts.ticket_measures(inputs.read_ticket_log(spark, folder))
    return measures_df.select("seq", "satisfaction_rating", "score")


def custom_field_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return each current ticket's custom fields and the tier extracted from them."""
    measures_df = facts.ticket_measures(inputs.tickets(spark, folder))
    return measures_df.select("ticket_id", "custom_fields", "tier")


def business_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticket's five durations in business minutes."""
    minute_cols = [f"{duration}_minutes" for duration in DURATIONS]
    return inputs.load_measured_facts_without_names(spark, folder).select(
        "ticket_id", *minute_cols
    )


def minutes_to_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticket's five durations in business hours."""
    hour_cols = [f"{duration}_hours" for duration in DURATIONS]
    return inputs.load_measured_facts_without_names(spark, folder).select(
        "ticket_id", *hour_cols
    )


def window_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reporting period as of each day's latest ticket fetch time."""
    fetch_date = F.col("fetched_at").cast("date").alias("fetch_date")
    runs_df = (
        inputs.read_ticket_log(spark, folder)
        .groupBy(fetch_date)
        .agg(F.max("fetched_at").alias("as_of"))
    )
    start, end = clock.window_bounds(F.col("as_of"))
    return runs_df.select(
        "fetch_date", start.alias("period_start"), end.alias("period_end")
    )


def period_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the email subject and period label for each period from `window_bounds`."""
    subject, period = formatting.period_labels(
        F.col("period_start"), F.col("period_end")
    )
    label_cols = subject.alias("subject"), period.alias("period")
    return window_bounds(spark, folder).select("fetch_date", *label_cols)


def completed_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the completed tickets used for the report's quality metrics."""
    measures_df = inputs.load_measured_facts_without_names(spark, folder)
    completed_df = scorecards.completed_only(
        scorecards.report_scope(measures_df, inputs.REPORT_END)
    )
    return completed_df.select("ticket_id", "status", "solved_at")


def solved_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weekly solved ticket count per agent."""
    return _select_agent_metrics(spark, folder, "solved_tickets")


def tier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly ticket counts per agent for the enterprise and teams tiers."""
    return _select_agent_metrics(spark, folder, *measures.TIER_COUNTS)


def rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly counts of good and bad ratings per agent."""
    return _select_agent_metrics(spark, folder, *measures.RATING_COUNTS)


def satisfaction_pct(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weekly percentage of good ratings per agent."""
    return _select_agent_metrics(spark, folder, "satisfaction_percentage")


def rated_pct(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weekly satisfaction survey response rate per agent."""
    return _select_agent_metrics(spark, folder, "percentage_tickets_rated")


def one_touch_pct(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weekly percentage of tickets solved with one reply, per agent."""
    return _select_agent_metrics(spark, folder, "one_touch_percentage")


def mean_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four weekly mean durations per agent."""
    return _select_agent_metrics(spark, folder, *measures.MEAN_DURATIONS)


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return solved and backlog ticket counts per assignee group."""
    return scorecards.status_counts(inputs.load_report_scope(spark, folder))


def group_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return quality metrics per assignee group."""
    return scorecards.group_quality(inputs.load_report_scope(spark, folder))


def format_percentage(spark: SparkSession, folder: str) -> DataFrame:
    """Format each agent's three percentage metrics as strings."""
    return display.format_measures(
        _select_agent_metrics(spark, folder, *measures.PERCENTAGES)
    )


def format_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Format each agent's four mean durations as strings."""
    return display.format_measures(mean_hours(spark, folder))


def hide_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the agent scorecard columns that are omitted from the email."""
    return display.hide_columns(
        scorecards.agent_scorecard(inputs.load_report_scope(spark, folder))
    )


def order_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the output of `hide_columns` in report order."""
    return display.order_scorecard(hide_columns(spark, folder), "name")


def display_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full group scorecard with display labels as column names."""
    return display.display_labels(
        scorecards.group_scorecard(inputs.load_report_scope(spark, folder))
    )


def html_table(spark: SparkSession, folder: str) -> DataFrame:
    """Render the weekly agent scorecard as one HTML table per channel."""
    scorecard_df = scorecards.agent_scorecard(
        inputs.load_report_scope(spark, folder), ["channel"]
    )
    return mail.agent_tables(scorecard_df, ["channel"]).select("channel", "html")


def scan_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each audience's contacts as read from the landing zone."""
    return landing.scan_contacts(spark, inputs.land_contacts(spark, folder))


def recipient_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return the email addresses for each audience in the landing zone."""
    contact_lists_df = landing.scan_contact_lists(
        spark, inputs.land_contacts(spark, folder)
    )
    return mail.recipient_lists(contact_lists_df)


def write_facts_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the facts as CSV and read all columns back as strings, as an external tool would."""
    facts_df = inputs.load_facts(spark, folder)
    csv_path = exports.write_facts_csv(
        facts_df, inputs.new_output_folder(spark, "export")
    )
    string_schema = ", ".join(f"{column} string" for column in facts_df.columns)
    return spark.read.schema(string_schema).options(**exports.CSV_OPTIONS).csv(csv_path)


def snapshot_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Write a snapshot of the facts and read it back."""
    path = inputs.new_output_folder(spark, "snapshot")
    exports.snapshot_facts(inputs.load_facts(spark, folder), path)
    return exports.read_snapshot(spark, path)


def report_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """Queue the weekly email built from the change logs and return its outbox record."""
    return queue_weekly_mail(
        inputs.load_facts(spark, folder),
        read_contact_lists(spark, folder),
        inputs.new_output_folder(spark, "mail"),
        as_of=inputs.REPORT_END,
        sender=inputs.SENDER,
        audience_id=inputs.AUDIENCE_ID,
    ).select("sender", "recipients", "subject", "html")


def _select_agent_metrics(spark: SparkSession, folder: str, *names: str) -> DataFrame:
    return scorecards.agent_scorecard(inputs.load_report_scope(spark, folder)).select(
        "name", *names
    )
