"""Sessionize assignee activity from the ticket stream.

Events are bucketed into time slots as wide as the inactivity gap, so each of an assignee's slots
belongs to only one session. Sessions are therefore merged from slots rather than events, which
bounds the rows a task processes per assignee by the time range, regardless of event volume.

Session counts are updated incrementally, so batch cost is independent of session length. To count
distinct tickets, each session stores one membership row per ticket: the slot of one of its events.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.functions.clock import time_bucket_index
from ticketloom.operators.skew import skew_join
from ticketloom.operators.versions import append_batches
from ticketloom.sources.keyed_table import KeyedTable
from ticketloom.sources.pruning import Ranges
from ticketloom.sources.scratch import Scratch
from ticketloom.sources.store import Draft, Store
from ticketloom.streaming.job import StreamJob

SESSIONS = KeyedTable("sessions", ("assignee_id", "session_start"))
_EVENTS = KeyedTable(
    "session_events", ("slot", "updated_at", "assignee_id", "ticket_id")
)
_SESSION_TICKETS = KeyedTable("session_tickets", ("ticket_id", "assignee_id", "slot"))


def agent_sessions(
    tickets: DataFrame, root: str, gap: timedelta = timedelta(minutes=30)
) -> StreamJob:
    """Group each assignee's updates into sessions, splitting when inactivity exceeds `gap`.

    Each micro-batch rewrites only the sessions that its events fall within, extend or merge.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        with Scratch(draft.spark, "batch") as scratch:
            _add_events(draft, scratch.keep(batch_df.distinct()), gap, scratch)

    def read_sessions(store: Store) -> DataFrame:
        return SESSIONS.read(store).select(
            *SESSIONS.key, "session_end", "updates", "tickets"
        )

    events = tickets.selectExpr("assignee_id", "id AS ticket_id", "updated_at").dropna()
    bucketed_events = events.withColumn(
        "slot", time_bucket_index(F.col("updated_at"), gap)
    )
    return StreamJob(bucketed_events, root, process_batch, read_sessions, "append")


def _add_events(
    draft: Draft, events: DataFrame, gap: timedelta, scratch: Scratch
) -> None:
    existing_sessions = []
    if SESSIONS.name in draft:
        slot_ranges = Ranges.covering(events, "slot")
        if not slot_ranges.bounds:
            return
        # Safe to prune: sessions only grow, and a tombstone carries the merged session's last slot.
        in_range = F.col("last_slot") >= slot_ranges.bounds[0][0] - 1
        existing_sessions = [
            SESSIONS.find(draft, events.select("assignee_id").distinct(), in_range)
        ]
        existing_events = draft.read(_EVENTS.name).where(slot_ranges.hold("slot"))
        events = events.join(existing_events, list(_EVENTS.key), "left_anti")
    new_events = _EVENTS.upsert(draft, events.sortWithinPartitions("slot"))
    new_intervals = new_events.groupBy(
        "assignee_id", F.col("slot").alias("last_slot")
    ).agg(
        F.min("updated_at").alias("session_start"),
        F.max("updated_at").alias("session_end"),
        F.count("*").alias("updates"),
        F.lit(0).cast("long").alias("tickets"),
    )
    intervals = scratch.keep(
        _merge_sessions(append_batches(new_intervals, *existing_sessions), gap)
    )
    new_tickets = _SESSION_TICKETS.upsert(
        draft, _find_new_session_tickets(draft, new_events, intervals, scratch)
    )
    SESSIONS.upsert(
        draft, _build_session_changes(intervals, new_tickets), remove="gone"
    )


def _merge_sessions(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Assign a `merged` session to new slots (`tickets = 0`) and the sessions they affect.

    `merged.base` is the interval with the most tickets. Its count is reused, so only tickets from
    the other intervals need to be checked.
    """
    assignee_window = Window.partitionBy("assignee_id").orderBy(
        "session_start", "tickets"
    )
    max_prev_end = F.max("session_end").over(
        assignee_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy("assignee_id", "session_no")
    agg_exprs = {
        "session_start": F.min("session_start"),
        "session_end": F.max("session_end"),
        "last_slot": F.max("last_slot"),
        "updates": F.sum("updates"),
        "base": F.max(F.struct("tickets", "first_slot", "last_slot")),
        "is_touched": F.bool_or(F.col("tickets") == 0),
    }
    merged = F.struct(
        *(expr.over(session_window).alias(name) for name, expr in agg_exprs.items())
    )
    return (
        intervals.withColumn(
            "first_slot", time_bucket_index(F.col("session_start"), gap)
        )
        .withColumn("opens", F.col("session_start") > max_prev_end + gap)
        .withColumn("session_no", F.count_if("opens").over(assignee_window))
        .withColumn("merged", merged)
        .where("merged.is_touched")
    )


def _find_new_session_tickets(
    draft: Draft, new_events: DataFrame, intervals: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return a membership row for each ticket in a merged session but not in its base interval."""
    slots = intervals.where(
        "tickets = 0 OR first_slot <> merged.base.first_slot"
    ).select(
        "assignee_id",
        "tickets",
        "merged",
        F.expr("explode(sequence(first_slot, last_slot)) slot"),
    )
    events = new_events.select(*_SESSION_TICKETS.key)
    memberships = events.limit(0)
    if _SESSION_TICKETS.name in draft:
        memberships = draft.read(_SESSION_TICKETS.name).select(*_SESSION_TICKETS.key)
        non_base_ranges = Ranges.covering(slots.where("tickets > 0"), "slot")
        events = events.union(memberships.where(non_base_ranges.hold("slot")))
    slots = slots.select(
        "assignee_id", "slot", "merged.session_start", "merged.base"
    ).distinct()
    candidates = scratch.keep(
        skew_join(
            events,
            slots,
            ["assignee_id", "slot"],
            ["ticket_id"],
            "inner",
            shaped_like=events,
        )
        .groupBy("ticket_id", *SESSIONS.key, "base")
        .agg(F.min("slot").alias("slot"))
    )
    existing = memberships.where(
        Ranges.covering(candidates, "ticket_id").hold("ticket_id")
    )
    is_in_base = F.expr(
        "ticket_id = ticket AND assignee_id = assignee"
        " AND seen_in BETWEEN base.first_slot AND base.last_slot"
    )
    new_tickets = candidates.join(
        existing.toDF("ticket", "assignee", "seen_in"), is_in_base, "left_anti"
    )
    return new_tickets.drop("base").sortWithinPartitions("ticket_id")


def _build_session_changes(intervals: DataFrame, new_tickets: DataFrame) -> DataFrame:
    """Return upserts for merged sessions and tombstones (`gone`) for the sessions they replace."""
    new_ticket_counts = new_tickets.groupBy(*SESSIONS.key).count()
    merged = intervals.select("assignee_id", "merged.*").distinct()
    upserts = merged.join(new_ticket_counts, list(SESSIONS.key), "left").selectExpr(
        *SESSIONS.key,
        "session_end",
        "last_slot",
        "updates",
        "base.tickets + coalesce(count, 0) AS tickets",
        "false AS gone",
    )
    superseded = intervals.where("tickets > 0 AND session_start > merged.session_start")
    tombstones = superseded.selectExpr(
        *SESSIONS.key, "merged.last_slot", "true AS gone"
    )
    return append_batches(upserts, tombstones)
