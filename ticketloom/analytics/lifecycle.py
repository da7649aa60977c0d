"""Status transitions and assignee changes derived from the ticket log."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.config import COMPLETED_STATUSES, UNFINISHED_STATUSES
from ticketloom.functions.clock import (
    HOUR,
    business_seconds_between,
    instant,
    seconds_between,
)
from ticketloom.functions.measures import percentage
from ticketloom.functions.ticket_fields import is_completed
from ticketloom.operators.ordered import next_row, sum_after, sum_before
from ticketloom.operators.skew import skew_join
from ticketloom.operators.timeline import Timeline

# The unfinished statuses that count toward each party's wait time.
WAITING_STATUSES = {"requester": ("new", "open", "hold"), "agent": ("pending",)}


def ticket_state_history(ticket_log: DataFrame) -> DataFrame:
    """Build a contiguous SCD Type 2 history of each ticket's status and assignee.

    `valid_to` is exclusive, and null for the current row.
    """
    one = F.lit(1)
    state_cols = ("status", "assignee_id")
    intervals = (
        Timeline.of(ticket_log, *state_cols)
        .changes(*state_cols, versions_after=sum_after(one))
        .look(
            spells_before=sum_before(one), next=next_row("updated_at", "versions_after")
        )
    )
    version_count = F.col("versions_after") - F.coalesce(
        "next.versions_after", F.lit(-1)
    )
    return intervals.rows.select(
        "ticket_id",
        (F.col("spells_before") + 1).cast("int").alias("spell_no"),
        *state_cols,
        F.col("updated_at").alias("valid_from"),
        F.col("next.updated_at").alias("valid_to"),
        version_count.alias("versions"),
    )


def status_transitions(ticket_log: DataFrame) -> DataFrame:
    """Count transitions per status pair, with the average hours spent in the source status."""
    status_changes = (
        Timeline.of(ticket_log, "status")
        .where(F.col("status").isNotNull())
        .changes("status")
    )
    transitions = (
        status_changes.with_next("status")
        .where(F.col("next").isNotNull())
        .groupBy(
            F.col("status").alias("from_status"),
            F.col("next.status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("ticket_id").alias("tickets"),
            (F.avg(seconds_to_next()) / HOUR).alias("avg_hours"),
        )
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_status"))
    share = percentage(F.col("transitions"), outgoing_total).alias("share_percentage")
    return transitions.select(
        "from_status", "to_status", "transitions", "tickets", share, "avg_hours"
    )


def time_in_status(ticket_log: DataFrame, as_of: datetime) -> DataFrame:
    """Sum each ticket's hours per unfinished status and business-hour wait times up to `as_of`."""
    cutoff = instant(as_of)
    versions = Timeline.of(
        ticket_log.where(F.col("updated_at") < cutoff), "status"
    ).with_next()
    interval = F.col("updated_at"), F.coalesce("next.updated_at", cutoff)

    def sum_hours(seconds: Column, *statuses: str) -> Column:
        return (
            F.sum(F.when(F.col("status").isin(*statuses), seconds).otherwise(0)) / HOUR
        )

    elapsed_seconds = seconds_between(*interval)
    business_seconds = business_seconds_between(*interval)
    return versions.groupBy("ticket_id").agg(
        *(
            sum_hours(elapsed_seconds, status).alias(f"{status}_hours")
            for status in UNFINISHED_STATUSES
        ),
        *(
            sum_hours(business_seconds, *statuses).alias(f"{party}_wait_business_hours")
            for party, statuses in WAITING_STATUSES.items()
        ),
    )


def reopen_rates(ticket_log: DataFrame) -> DataFrame:
    """Compute each assignee's reopen rate and average hours from solve to reopen."""
    status = F.col("status")
    solves = (
        Timeline.of(ticket_log, "status", "assignee_id")
        .where(status.isin(*COMPLETED_STATUSES, *UNFINISHED_STATUSES))
        .with_column("completed", is_completed(status))
        .changes("completed")
        .with_next()
        .where("completed")
    )
    return solves.groupBy("assignee_id").agg(
        F.count("*").alias("solves"),
        F.count("next").alias("reopened"),
        percentage(F.count("next"), F.count("*")).alias("reopen_percentage"),
        (F.avg(seconds_to_next()) / HOUR).alias("avg_hours_to_reopen"),
    )


def handoff_counts(ticket_log: DataFrame) -> DataFrame:
    """Count ticket handoffs from each assignee to another, ignoring unassigned periods."""
    assigned = Timeline.of(ticket_log, "assignee_id").where(
        F.col("assignee_id").isNotNull()
    )
    from_assignee = F.col("assignee_id")
    to_assignee = F.col("next.assignee_id")
    return (
        assigned.with_next("assignee_id")
        .where(from_assignee != to_assignee)
        .groupBy(from_assignee.alias("from_id"), to_assignee.alias("to_id"))
        .agg(
            F.count("*").alias("handoffs"),
            F.count_distinct("ticket_id").alias("tickets"),
        )
    )


def agent_handoffs(ticket_log: DataFrame, names: DataFrame) -> DataFrame:
    """Enrich `handoff_counts` with both assignees' names from `user_names`."""
    handoffs = handoff_counts(ticket_log)
    for side, other_side in (("from", "to"), ("to", "from")):
        name_lookup = names.toDF(f"{side}_id", f"{side}_name")
        handoffs = skew_join(
            handoffs, name_lookup, [f"{side}_id"], [f"{other_side}_id"]
        )
    return handoffs.select(
        "from_id", "to_id", "from_name", "to_name", "handoffs", "tickets"
    )


def seconds_to_next() -> Column:
    """Return seconds until the next `Timeline.with_next` row, or null for a ticket's last row."""
    return seconds_between(F.col("updated_at"), F.col("next.updated_at"))
