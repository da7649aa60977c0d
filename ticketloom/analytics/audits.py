"""Reconciliation and data quality checks for the report, its source logs and its recipients."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.config import (
    COMPLETED_STATUSES,
    DEFAULT_CONFIG,
    DELETED_STATUS,
    ENTITY_KEYS,
    UNFINISHED_STATUSES,
    ReportConfig,
)
from ticketloom.functions.clock import HOUR, in_window, seconds_between
from ticketloom.functions.measures import satisfaction_pct
from ticketloom.functions.ticket_fields import is_backlog, is_completed, is_deleted
from ticketloom.operators import facts
from ticketloom.operators.ordered import OrderedRows, min_after, previous_row
from ticketloom.operators.scorecards import completed_only, report_scope
from ticketloom.operators.timeline import Timeline
from ticketloom.operators.versions import append_batches, latest_tickets
from ticketloom.sources.logs import Logs

# Fact columns that affect the report, in the order the change feed lists them.
TRACKED_COLUMNS = (
    "status",
    "assignee_id",
    "name",
    "satisfaction_rating",
    "custom_fields",
    "solved_at",
    "replies",
)

# References from a current ticket, as (foreign key column, referenced log).
TICKET_LINKS = {
    "assignee": ("assignee_id", "users"),
    "requester": ("requester_id", "users"),
    "problem": ("problem_id", "tickets"),
    "followup": ("followup_of", "tickets"),
    "metric_set": ("ticket_id", "metric_sets"),
}

_EMAIL_PATTERN = r"\A[^@\s]+@[^@\s]+\.[^@\s]+\z"


def report_reconciliation(
    logs: Logs, as_of: datetime, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count all tickets, including deleted ones, by report section or exclusion reason."""
    tickets = facts.as_ticket_rows(latest_tickets(logs.tickets))
    with_metrics = facts.join_metrics(
        tickets, logs.metric_sets.withColumn("measured", F.lit(True))
    )
    all_facts = facts.join_assignee(
        with_metrics, facts.user_names(logs.users), logs.tickets
    )
    reasons = {
        "deleted": is_deleted(F.col("status")),
        "backlog": is_backlog(F.col("status")),
        "uncounted_status": ~F.col("completed"),
        "no_metric_set": F.col("measured").isNull(),
        "no_solved_at": F.col("solved_at").isNull(),
        "outside_period": ~in_window(F.col("solved_at"), as_of, config.days),
        "group_table_only": F.col("name").isNull(),
        "both_tables": F.lit(True),
    }
    first_reason = F.coalesce(
        *(F.when(condition, name) for name, condition in reasons.items())
    )
    outcomes = facts.ticket_measures(all_facts, config).select(
        first_reason.alias("outcome")
    )
    counts = outcomes.agg(
        *(F.count_if(F.col("outcome") == name).alias(name) for name in reasons)
    )
    return counts.unpivot([], list(reasons), "outcome", "tickets")


def report_restatement(
    logs: Logs, sent_at: datetime, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare the agent scorecard as of `sent_at` with the same period using current data."""

    def get_agent_solves(view: str, source_logs: Logs) -> DataFrame:
        measured = facts.ticket_measures(facts.ticket_facts(source_logs), config)
        solved = completed_only(report_scope(measured, sent_at, config.days))
        attributed = solved.where(F.col("name").isNotNull())
        return attributed.select("ticket_id", "name", F.struct("score").alias(view))

    sent = get_agent_solves("sent", logs.fetched_by(sent_at))
    current = get_agent_solves("now", logs)
    satisfaction_cols = [
        satisfaction_pct(
            F.count_if(F.col(view)["score"] == "good"),
            F.count_if(F.col(view)["score"] == "bad"),
        ).alias(f"satisfaction_{view}")
        for view in ("sent", "now")
    ]
    return (
        sent.join(current, ["ticket_id", "name"], "full")
        .groupBy("name")
        .agg(
            F.count("sent").alias("solved_sent"),
            F.count("now").alias("solved_now"),
            *satisfaction_cols,
            F.count_if(F.col("sent").isNull()).alias("tickets_added"),
            F.count_if(F.col("now").isNull()).alias("tickets_removed"),
        )
    )


def facts_change_feed(
    old_facts: DataFrame,
    new_facts: DataFrame,
    tracked_cols: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Return the inserts, updates and deletes between two fact snapshots."""

    def select_tracked(df: DataFrame, alias: str) -> DataFrame:
        status = F.col("status").alias(f"{alias}_status")
        return df.select("ticket_id", status, F.struct(*tracked_cols).alias(alias))

    old, new = F.col("old"), F.col("new")
    in_both = old.isNotNull() & new.isNotNull()
    changed = [
        F.when(in_both & ~old[name].eqNullSafe(new[name]), name)
        for name in tracked_cols
    ]
    change_type = (
        F.when(in_both, "update").when(old.isNull(), "insert").otherwise("delete")
    )
    return (
        select_tracked(old_facts, "old")
        .join(select_tracked(new_facts, "new"), "ticket_id", "full")
        .where(~old.eqNullSafe(new))
        .select(
            "ticket_id",
            change_type.alias("change_type"),
            F.array_compact(F.array(*changed)).alias("changed_columns"),
            "old_status",
            "new_status",
        )
    )


def log_quality_audit(logs: Logs) -> DataFrame:
    """Count rows and distinct, undated, tied and late-arriving records per log and fetch date.

    Records are sorted per key by update time, then arrival order. A record is tied if the previous
    one has the same update time, and late if any subsequent one arrived before it.
    """
    records = append_batches(
        *(
            logs.of(entity).select(
                F.lit(entity).alias("entity"),
                F.col(key).alias("key"),
                "updated_at",
                "seq",
                F.col("fetched_at").cast("date").alias("fetch_date"),
            )
            for entity, key in ENTITY_KEYS.items()
        )
    )
    deduplicated = (
        OrderedRows.by(records, ["entity", "key"], ["updated_at", "seq"])
        .transform(
            lambda df: df.groupBy(*records.columns).agg(F.count("*").alias("copies"))
        )
        .look(before=previous_row("updated_at"), newer=min_after(F.col("seq")))
        .rows
    )
    updated_at = F.col("updated_at")
    return deduplicated.groupBy("entity", "fetch_date").agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("records"),
        F.count_if(updated_at.isNull()).alias("undated_records"),
        F.count_if(F.col("before.updated_at") == updated_at).alias("tied_records"),
        F.count_if(updated_at.isNotNull() & (F.col("newer") < F.col("seq"))).alias(
            "late_records"
        ),
    )


def broken_references(logs: Logs) -> DataFrame:
    """Find users, tickets and metric sets that are referenced but missing from the logs.

    References are aggregated and ingested IDs are deduplicated before the anti-join.
    """
    foreign_keys = [
        F.expr(f"struct('{kind}' AS kind, '{entity}' AS entity, {column} AS id)")
        for kind, (column, entity) in TICKET_LINKS.items()
    ]
    ticket_refs = (
        facts.current_tickets(logs.tickets)
        .select(F.inline(F.array(*foreign_keys)))
        .dropna()
        .groupBy("kind", "entity", "id")
        .agg(F.count("*").alias("referrers"))
    )
    ids_by_entity = {
        entity: logs.of(entity).select(F.col(key).alias("id")).distinct()
        for entity, key in ENTITY_KEYS.items()
    }
    metric_refs = ids_by_entity["metric_sets"].selectExpr(
        "'ticket' AS kind", "'tickets' AS entity", "id", "1L AS referrers"
    )
    known_ids = append_batches(
        *(
            ids.withColumn("entity", F.lit(entity))
            for entity, ids in ids_by_entity.items()
        )
    )
    missing = ticket_refs.unionByName(metric_refs).join(
        known_ids, ["entity", "id"], "left_anti"
    )
    return missing.select("kind", F.col("id").alias("missing_id"), "referrers")


def stale_metric_sets(logs: Logs) -> DataFrame:
    """Find completed tickets whose latest metric set predates their most recent completion.

    The metric set's solve time and durations reflect an earlier state, so the report omits the
    ticket or counts it in the wrong week until the metric set is fetched again.
    """
    completions = (
        Timeline.of(logs.tickets, "status")
        .where(
            F.col("status").isin(
                *COMPLETED_STATUSES, *UNFINISHED_STATUSES, DELETED_STATUS
            )
        )
        .with_column("completed", is_completed(F.col("status")))
        .changes("completed")
        .with_next()
        .where(F.col("completed") & F.col("next").isNull())
    )
    measured_at = F.col("metric_updated_at")
    completed_at = F.col("updated_at")
    currently_completed = facts.current_tickets(logs.tickets).where(
        is_completed(F.col("status"))
    )
    completions = completions.join(currently_completed, "ticket_id", "left_semi")
    stale = facts.join_metrics(completions, logs.metric_sets).where(
        measured_at < completed_at
    )
    return stale.select(
        "ticket_id",
        completed_at.alias("completed_at"),
        "metric_id",
        measured_at,
        (seconds_between(measured_at, completed_at) / HOUR).alias("hours_behind"),
    )


def recipient_audit(contact_lists: DataFrame) -> DataFrame:
    """Count invalid, unsubscribed and duplicate contacts and reachable addresses per audience.

    Messages use their recipient lists unmodified, so this audit shows what a sender would reject.
    Addresses are trimmed and lowercased, and one opt-out applies to all entries for an address.
    """
    contacts = contact_lists.select(
        "audience_id", F.posexplode_outer("data").alias("at", "who")
    )
    addresses = contacts.groupBy(
        "audience_id", F.lower(F.trim("who.email")).alias("address")
    ).agg(
        F.count("at").alias("entries"), F.count_if("who.unsubscribed").alias("opt_outs")
    )
    entries = F.col("entries")
    opted_out = F.col("opt_outs") > 0
    is_valid = F.coalesce(F.col("address").rlike(_EMAIL_PATTERN), F.lit(False))
    counts = {
        "invalid_contacts": F.when(~is_valid, entries),
        "unsubscribed_contacts": F.when(is_valid & opted_out, entries),
        "repeated_contacts": F.when(is_valid & ~opted_out, entries - 1),
        "reachable_addresses": F.when(is_valid & ~opted_out, 1),
    }
    return addresses.groupBy("audience_id").agg(
        F.sum(entries).alias("contacts"),
        *(F.sum(count.otherwise(0)).alias(name) for name, count in counts.items()),
    )
