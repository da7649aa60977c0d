"""Ticket fact table: one denormalized row per ticket with its current state and derived columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.config import DEFAULT_CONFIG, DURATIONS, ReportConfig
from ticketloom.functions import json_text, ticket_fields
from ticketloom.functions.clock import parse_wall_clock
from ticketloom.functions.custom_fields import custom_field_pairs, custom_field_value
from ticketloom.functions.reuse import built_once
from ticketloom.operators import versions
from ticketloom.operators.skew import skew_join
from ticketloom.sources.logs import Logs

# Ingestion metadata, which is not part of a ticket's state.
INGESTION_COLUMNS = ("seq", "fetched_at", "page_no", "record_no")


def as_ticket_rows(tickets: DataFrame) -> DataFrame:
    """Drop free-text and ingestion columns from ticket versions and rename `id` to `ticket_id`."""
    state = versions.drop_free_text(tickets).drop(*INGESTION_COLUMNS)
    return state.withColumnRenamed("id", "ticket_id")


def current_tickets(ticket_log: DataFrame) -> DataFrame:
    """Return the latest version of each ticket, excluding deleted tickets."""
    return as_ticket_rows(versions.exclude_deleted(versions.latest_tickets(ticket_log)))


def user_names(user_log: DataFrame) -> DataFrame:
    """Return each user's current name as `(assignee_id, name)`."""
    return versions.latest_users(user_log).select(
        F.col("id").alias("assignee_id"), "name"
    )


def join_metrics(tickets: DataFrame, metric_log: DataFrame) -> DataFrame:
    """Join each ticket's latest metric set, prefixing `id` and conflicting columns with `metric_`.

    Both sides are already partitioned by ticket from deduplication, so the join itself needs no
    shuffle.
    """
    metrics = versions.latest_metric_sets(metric_log).drop(*INGESTION_COLUMNS)
    reserved_names = {"id", "name", *tickets.columns} - {"ticket_id"}
    renames = {
        column: f"metric_{column}"
        for column in metrics.columns
        if column in reserved_names
    }
    return tickets.join(metrics.withColumnsRenamed(renames), "ticket_id", "left")


def join_assignee(
    tickets: DataFrame, names: DataFrame, shaped_like: DataFrame | None = None
) -> DataFrame:
    """Add `name` from `user_names` after `assignee_id`; null if unassigned or unknown.

    Pass the ticket log as `shaped_like` to detect hot assignee keys from one of its columns.
    """
    tickets = tickets.withColumnRenamed("name", "ticket_name")
    columns = tickets.columns
    columns.insert(columns.index("assignee_id") + 1, "name")
    joined = skew_join(
        tickets, names, ["assignee_id"], ["ticket_id"], shaped_like=shaped_like
    )
    return joined.select(*columns)


def ticket_facts(logs: Logs, start_time: int = 0) -> DataFrame:
    """Build one row per non-deleted ticket, with its latest metric set and current assignee name.

    `start_time`, in epoch seconds, keeps only the tickets updated since then; 0 keeps all. The
    filter does not apply to the user and metric set lookups.
    """
    ticket_log = (
        versions.updated_since(logs.tickets, start_time) if start_time else logs.tickets
    )
    tickets = join_metrics(current_tickets(ticket_log), logs.metric_sets)
    return join_assignee(tickets, user_names(logs.users), shaped_like=ticket_log)


def ticket_measures(
    facts: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Parse raw ticket facts into the measures used by every scorecard and analysis.

    Adds `completed`, `score` and `tier`. If metric sets are joined, `solved_at` becomes a
    timestamp and each duration gets `<duration>_minutes` and `<duration>_hours` in business
    time. If assignee names are joined, adds `assignee_group`. Spark prunes unused columns.
    """
    has_metrics = "solved_at" in facts.columns
    has_names = "name" in facts.columns
    measures = facts.withColumns(_derived_columns(config, has_metrics, has_names))
    return measures.withColumns(_duration_hour_columns()) if has_metrics else measures


def custom_field_values(tickets: DataFrame) -> DataFrame:
    """Explode each ticket's custom fields into `(ticket_id, field_id, field_value)` rows.

    Non-integer ids are dropped, and duplicate ids keep their first entry. String values are
    returned unquoted; other values are serialized as compact JSON.
    """

    def deduplicate_fields(pairs: Column) -> Column:
        ids = pairs["field_id"]
        return F.filter(
            pairs, lambda pair, i: F.array_position(ids, pair["field_id"]) == i + 1
        )

    pairs = custom_field_pairs(F.col("custom_fields"))
    return tickets.select(
        "ticket_id", F.inline(json_text.let(pairs, deduplicate_fields))
    )


@built_once
def _derived_columns(
    config: ReportConfig, has_metrics: bool, has_names: bool
) -> dict[str, Column]:
    columns = {
        "completed": ticket_fields.is_completed(F.col("status")),
        "score": ticket_fields.satisfaction_score(F.col("satisfaction_rating")),
        "tier": custom_field_value(F.col("custom_fields"), config.tier_field_id),
    }
    if has_names:
        columns["assignee_group"] = ticket_fields.assignee_group(F.col("name"), config)
    if has_metrics:
        columns["solved_at"] = parse_wall_clock(F.col("solved_at"), config.strict)
        for duration in DURATIONS:
            raw = F.col(f"{duration}_time_in_minutes")
            columns[f"{duration}_minutes"] = ticket_fields.business_minutes(raw)
    return columns


@built_once
def _duration_hour_columns() -> dict[str, Column]:
    return {
        f"{d}_hours": ticket_fields.minutes_to_hours(F.col(f"{d}_minutes"))
        for d in DURATIONS
    }
