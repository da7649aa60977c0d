"""Backlog (open and pending tickets) analytics: ageing, agent workload and history."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.config import DEFAULT_CONFIG, ReportConfig
from ticketloom.functions.clock import DAY, instant, seconds_between, week_start
from ticketloom.functions.custom_fields import custom_field_value
from ticketloom.functions.ticket_fields import is_backlog, is_completed
from ticketloom.operators.grouping import top_n_per_key
from ticketloom.operators.ordered import previous_row, scan, sum_before
from ticketloom.operators.timeline import Timeline

AGE_BAND_DAYS = (1, 7, 30)

# Backlog inflows (+1) and outflows (-1). "set_aside" covers on-hold, deleted and similar statuses.
BACKLOG_FLOWS = {
    "opened": 1,
    "reopened": 1,
    "moved_in": 1,
    "completed": -1,
    "set_aside": -1,
    "moved_out": -1,
}


def backlog_ageing(
    tickets: DataFrame, as_of: datetime, band_days: Sequence[int] = AGE_BAND_DAYS
) -> DataFrame:
    """Aggregate each queue's backlog by age band at `as_of`."""
    age_days = seconds_between(F.col("created_at"), instant(as_of)) / DAY
    band = F.when(age_days.isNull(), "unknown")
    for days in sorted(band_days):
        band = band.when(age_days < days, f"under_{days}")
    return (
        tickets.where(is_backlog(F.col("status")))
        .groupBy("group_id", band.otherwise(f"{max(band_days)}_plus").alias("age_band"))
        .agg(
            F.count("*").alias("backlog_tickets"),
            F.count_if(F.col("status") == "open").alias("open_tickets"),
            F.count_if(F.col("status") == "pending").alias("pending_tickets"),
            F.count_if(F.col("assignee_id").isNull()).alias("unassigned_tickets"),
            F.avg(age_days).alias("avg_age_days"),
        )
    )


def oldest_backlog_per_agent(
    tickets: DataFrame,
    names: DataFrame,
    limit: int = 5,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return each assignee's oldest backlog tickets, treating unassigned tickets as one group.

    `user_names` and tiers are looked up only after the limit is applied.
    """
    backlog = tickets.where(is_backlog(F.col("status"))).select(
        "ticket_id", "assignee_id", "status", "created_at", "custom_fields"
    )
    oldest_first = [F.asc_nulls_last("created_at"), "ticket_id"]
    oldest = top_n_per_key(
        backlog, "assignee_id", oldest_first, limit, "place", "backlog_tickets"
    )
    tier = custom_field_value(F.col("custom_fields"), config.tier_field_id).alias(
        "tier"
    )
    return oldest.join(names, "assignee_id", "left").select(
        "ticket_id",
        "assignee_id",
        "name",
        "place",
        "status",
        "created_at",
        tier,
        "backlog_tickets",
    )


def daily_backlog(ticket_log: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Compute each queue's end-of-day backlog, omitting days with no backlog.

    Each version contributes +1 on its start date and -1 on its end date. Only per-queue running
    totals are exploded into daily rows, so the cost does not grow with ticket age.
    """
    cutoff = instant(datetime.combine(end_date + timedelta(days=1), time()))
    timeline = Timeline.of(
        ticket_log.where(F.col("updated_at") < cutoff), "status", "group_id"
    )
    day = F.greatest(F.col("at").cast("date"), F.lit(start_date))
    changes = (
        _backlog_changes(timeline)
        .groupBy("group_id", day.alias("day"))
        .agg(*(_net_change(status).alias(status) for status in ("open", "pending")))
    )
    window = Window.partitionBy("group_id").orderBy("day")
    valid_to = F.coalesce(F.lead("day").over(window) - 1, F.lit(end_date))
    running_totals = changes.select(
        "group_id",
        F.sequence("day", valid_to).alias("dates"),
        F.sum("open").over(window).alias("open_tickets"),
        F.sum("pending").over(window).alias("pending_tickets"),
    )
    return running_totals.select(
        F.explode("dates").alias("backlog_date"),
        "group_id",
        "open_tickets",
        "pending_tickets",
        (F.col("open_tickets") + F.col("pending_tickets")).alias("backlog_tickets"),
    ).where("backlog_tickets > 0")


def weekly_backlog_flow(ticket_log: DataFrame) -> DataFrame:
    """Count backlog inflows and outflows per queue and calendar week.

    Every entry and exit maps to exactly one of the `BACKLOG_FLOWS`, so their signed sum equals
    the change in `backlog_tickets`, the end-of-week backlog size.
    """
    curr = F.struct("status", "group_id")
    prev = F.col("before")
    in_backlog = is_backlog(curr["status"])
    was_in_backlog = is_backlog(prev["status"])
    is_transfer = (
        in_backlog & was_in_backlog & ~curr["group_id"].eqNullSafe(prev["group_id"])
    )
    inflow = F.when(is_completed(prev["status"]), "reopened").otherwise("opened")
    outflow = F.when(is_completed(curr["status"]), "completed").otherwise("set_aside")
    events = [
        F.struct(state["group_id"].alias("group_id"), flow.alias("flow"))
        for state, flow in (
            (
                curr,
                F.when(is_transfer, "moved_in").when(
                    in_backlog & ~was_in_backlog, inflow
                ),
            ),
            (
                prev,
                F.when(is_transfer, "moved_out").when(
                    was_in_backlog & ~in_backlog, outflow
                ),
            ),
        )
    ]
    versions = Timeline.of(ticket_log, "status", "group_id")
    weekly_flows = (
        versions.look(before=previous_row("status", "group_id"))
        .rows.select(
            week_start(F.col("updated_at")).alias("week"), F.inline(F.array(*events))
        )
        .where(F.col("flow").isNotNull())
        .groupBy("group_id", F.col("week").alias("week_start"))
        .agg(*(F.count_if(F.col("flow") == flow).alias(flow) for flow in BACKLOG_FLOWS))
    )
    net_change = sum(sign * F.col(flow) for flow, sign in BACKLOG_FLOWS.items())
    window = Window.partitionBy("group_id").orderBy("week_start")
    return weekly_flows.withColumn("backlog_tickets", F.sum(net_change).over(window))


def agent_peak_load(ticket_log: DataFrame) -> DataFrame:
    """Return each assignee's peak backlog, when it was first reached, and their current backlog."""
    changes = (
        _backlog_changes(Timeline.of(ticket_log, "status", "assignee_id"))
        .where(F.col("assignee_id").isNotNull())
        .groupBy("assignee_id", "at")
        .agg(F.sum("change").alias("change"))
    )
    running_totals = scan(
        changes, ["assignee_id"], ["at"], held=sum_before(F.col("change"))
    )
    backlog_size = F.col("held") + F.col("change")
    return running_totals.groupBy("assignee_id").agg(
        F.max(backlog_size).alias("peak_tickets"),
        F.min_by("at", F.struct(-backlog_size, "at")).alias("peak_at"),
        F.sum("change").alias("final_tickets"),
    )


def _backlog_changes(timeline: Timeline) -> DataFrame:
    """Emit a `change` of +1 at each backlog version's start and -1 at its end, if it has one."""
    start = F.struct(F.col("updated_at").alias("at"), F.lit(1).alias("change"))
    end = F.struct(F.col("next.updated_at").alias("at"), F.lit(-1).alias("change"))
    versions = timeline.with_next().where(is_backlog(F.col("status")))
    return versions.select("*", F.inline(F.array(start, end))).where(
        F.col("at").isNotNull()
    )


def _net_change(status: str) -> Column:
    return F.sum(F.when(F.col("status") == status, F.col("change")).otherwise(0))
