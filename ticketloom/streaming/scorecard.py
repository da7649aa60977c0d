"""Streaming group scorecard, updated incrementally from the ticket, metric set and user logs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.config import DEFAULT_CONFIG, DURATIONS, ENTITY_KEYS, ReportConfig
from ticketloom.functions.measures import ADDITIVE_MEASURES, add_tallies, contributions
from ticketloom.functions.ticket_fields import assignee_group
from ticketloom.operators.facts import ticket_measures
from ticketloom.operators.scorecards import group_measures, report_scope
from ticketloom.operators.versions import append_batches, exclude_deleted, version_rank
from ticketloom.sources.keyed_table import KeyedTable
from ticketloom.sources.logs import Logs
from ticketloom.sources.scratch import Scratch
from ticketloom.sources.store import Draft
from ticketloom.streaming.job import StreamJob

SCORECARD_TABLE = "group_scorecard"
_ASSIGNEE_TABLE = "assignee_tallies"

# Stores only in-scope tickets, so it scales with the reporting period and backlog, not history.
_CONTRIBUTIONS = KeyedTable("ticket_contributions", ("ticket_id",))

REQUIRED_COLUMNS = {
    "tickets": ("status", "assignee_id", "satisfaction_rating", "custom_fields"),
    "metric_sets": (
        "solved_at",
        "replies",
        *(f"{name}_time_in_minutes" for name in DURATIONS),
    ),
    "users": ("name",),
}


def live_scorecard(
    logs: Logs, root: str, as_of: datetime, config: ReportConfig = DEFAULT_CONFIG
) -> StreamJob:
    """Build a job that publishes the group scorecard for a fixed period after each micro-batch.

    Spark state holds the latest version of each ticket, metric set and user. When a ticket
    changes, its previous contribution is retracted from the assignee totals and the new one is
    added. Renaming a user only regroups that assignee's totals row, without reprocessing tickets.
    """

    def select_versions(entity: str) -> DataFrame:
        row = F.struct(*REQUIRED_COLUMNS[entity]).alias("row")
        return logs.of(entity).select(
            F.lit(entity == "users").alias("is_user"),
            F.col(ENTITY_KEYS[entity]).alias("key"),
            F.struct(version_rank().alias("rank"), row).alias(entity),
        )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        with Scratch(draft.spark, "batch") as scratch:
            changes = scratch.keep(batch_df)
            group_updates = changes.where("is_user").select(
                F.col("key").alias("assignee_id"),
                assignee_group(F.col("users.row.name"), config).alias("new_group"),
            )
            deltas = _update_contributions(draft, changes, as_of, config, scratch)
            assignees = _update_assignees(
                draft, append_batches(deltas, group_updates), config
            )
        groups = (
            assignees.where("tickets > 0").groupBy("assignee_group").agg(*add_tallies())
        )
        draft.replace(
            SCORECARD_TABLE, groups.select("assignee_group", *group_measures())
        )

    latest_df = (
        append_batches(*map(select_versions, REQUIRED_COLUMNS))
        .groupBy("is_user", "key")
        .agg(*(F.max(entity).alias(entity) for entity in REQUIRED_COLUMNS))
    )
    return StreamJob(
        latest_df, root, process_batch, lambda store: store.read(SCORECARD_TABLE)
    )


def _update_contributions(
    draft: Draft,
    changes: DataFrame,
    as_of: datetime,
    config: ReportConfig,
    scratch: Scratch,
) -> DataFrame:
    """Upsert changed tickets' contributions and return them with the previous values negated."""
    tickets = changes.where(F.col("tickets").isNotNull()).select(
        F.col("key").alias("ticket_id"), "tickets.row.*", "metric_sets.row.*"
    )
    in_scope = report_scope(
        ticket_measures(exclude_deleted(tickets), config), as_of, config.days
    )
    current = in_scope.select("ticket_id", "assignee_id", *contributions())
    if _CONTRIBUTIONS.name not in draft:
        return _CONTRIBUTIONS.upsert(draft, current)
    previous = scratch.keep(_CONTRIBUTIONS.find(draft, tickets.select("ticket_id")))
    upserts = current.withColumn("gone", F.lit(False))
    staged = upserts.join(previous.select("ticket_id"), "ticket_id", "full").fillna(
        {"gone": True}
    )
    retractions = previous.selectExpr(
        "assignee_id", *(f"-{c} AS {c}" for c in ADDITIVE_MEASURES)
    )
    return append_batches(
        _CONTRIBUTIONS.upsert(draft, staged, remove="gone"), retractions
    )


def _update_assignees(
    draft: Draft, changes: DataFrame, config: ReportConfig
) -> DataFrame:
    """Update assignee totals, retaining all bots and any assignee with in-scope tickets."""
    df = changes.withColumn("assignee_group", F.lit(None).cast("string"))
    if _ASSIGNEE_TABLE in draft:
        df = append_batches(df, draft.read(_ASSIGNEE_TABLE))
    group = F.coalesce(
        F.max("new_group"), F.max("assignee_group"), F.lit(config.team_name)
    )
    totals = df.groupBy("assignee_id").agg(
        group.alias("assignee_group"), *add_tallies()
    )
    should_retain = (F.col("tickets") > 0) | (
        F.col("assignee_group") != config.team_name
    )
    return draft.replace(_ASSIGNEE_TABLE, totals.where(should_retain))
