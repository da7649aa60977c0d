"""Streaming alerts on the ticket feed. Late records can update or retract an alert."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.config import DEFAULT_CONFIG, ReportConfig
from ticketloom.functions.clock import time_bucket_index
from ticketloom.operators.facts import join_assignee, ticket_measures, user_names
from ticketloom.operators.versions import append_batches, version_rank
from ticketloom.sources.keyed_table import KeyedTable
from ticketloom.sources.pruning import Ranges
from ticketloom.sources.scratch import Scratch, materialize
from ticketloom.sources.store import Draft
from ticketloom.streaming.job import StreamJob

# The statuses in which a ticket waits for the helpdesk to act.
AWAITING_STATUSES = ("new", "open")

BAD_RATINGS = KeyedTable("bad_rating_alerts", ("ticket_id",))
IDLE_ALERTS = KeyedTable("idle_alerts", ("ticket_id", "slot"))
_TICKET_INTERVALS = KeyedTable("ticket_stretches", ("ticket_id", "slot"))


def bad_rating_alerts(
    tickets: DataFrame,
    user_log: DataFrame,
    root: str,
    config: ReportConfig = DEFAULT_CONFIG,
) -> StreamJob:
    """Maintain one alert per ticket ever rated bad, based on its earliest bad-rated version.

    `user_log` is a static DataFrame. User names are read from it once, when the job is created.
    """
    name_lookup = materialize(user_names(user_log))
    alert = F.struct(F.col("updated_at").alias("rated_at"), "assignee_id", "tier")
    first_bad_ratings = (
        ticket_measures(tickets, config)
        .where(F.col("score") == "bad")
        .groupBy(F.col("id").alias("ticket_id"))
        .agg(F.min_by(alert, version_rank()).alias("alert"))
        .select("ticket_id", "alert.*")
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        with Scratch(draft.spark, "batch") as scratch:
            alerts = scratch.keep(batch_df)
            BAD_RATINGS.upsert(
                draft, join_assignee(alerts, name_lookup, shaped_like=alerts)
            )

    return StreamJob(first_bad_ratings, root, process_batch, BAD_RATINGS.read)


def idle_ticket_alerts(
    tickets: DataFrame, root: str, patience: timedelta = timedelta(hours=48)
) -> StreamJob:
    """Alert when a new or open ticket has no update for longer than the `patience` timeout.

    The current time is the latest event time across the feed. Updates are grouped into buckets of
    width `patience`. Only a ticket's last version in a bucket can time out, so only it is stored.
    """
    last_version = F.max_by(F.struct("status", "assignee_id"), version_rank())
    intervals = (
        tickets.where(F.col("updated_at").isNotNull())
        .groupBy(
            F.col("id").alias("ticket_id"),
            time_bucket_index(F.col("updated_at"), patience).alias("slot"),
        )
        .agg(
            F.min("updated_at").alias("first_at"),
            F.max("updated_at").alias("idle_since"),
            last_version.alias("last"),
        )
        .select("ticket_id", "slot", "first_at", "idle_since", "last.*")
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        _update_idle_alerts(draft, _TICKET_INTERVALS.upsert(draft, batch_df), patience)

    return StreamJob(
        intervals,
        root,
        process_batch,
        lambda store: IDLE_ALERTS.read(store).drop("slot"),
    )


def _update_idle_alerts(
    draft: Draft, changed_df: DataFrame, patience: timedelta
) -> None:
    """Re-evaluate alerts for tickets with changed intervals or a newly expired idle timeout.

    Gaps between updates can only shrink. Before a ticket's earliest changed interval, only existing
    alerts can therefore change, so those older intervals are not read. Each table is read once.
    """
    idle_since = F.col("idle_since")
    bucket = F.col("slot")
    prev_time = _timestamp_literal(draft.notes.get("clock"))
    max_event_time = F.greatest(prev_time, F.max(idle_since)).cast("string")
    min_bucket, draft.notes["clock"] = changed_df.agg(
        F.min(bucket), max_event_time
    ).first()
    now = _timestamp_literal(draft.notes["clock"])
    was_within_timeout = idle_since >= prev_time - patience
    is_recent = (
        F.coalesce(time_bucket_index(prev_time - patience, patience), F.lit(min_bucket))
        <= bucket
    )

    # Scan older buckets only for tickets with late-arriving records.
    late_id_ranges = Ranges.covering(changed_df.where(~is_recent), "ticket_id")
    scan_filter = is_recent | (
        late_id_ranges.hold("ticket_id") & (bucket >= min_bucket)
    )
    changed_tickets = changed_df.groupBy("ticket_id").agg(
        F.min(bucket).alias("changed_from")
    )
    intervals = _TICKET_INTERVALS.read_where(draft, scan_filter).join(
        changed_tickets, "ticket_id", "left"
    )
    candidates = intervals.where(was_within_timeout | (bucket >= F.col("changed_from")))
    candidates = candidates.withColumns(
        {"resumed_at": _timestamp_literal(None), "was_alert": F.lit(False)}
    )
    if IDLE_ALERTS.name in draft:
        id_filter = Ranges.covering(changed_df, "ticket_id").hold("ticket_id")
        existing_alerts = IDLE_ALERTS.find(
            draft, changed_tickets.select("ticket_id"), id_filter
        )
        candidates = append_batches(
            candidates, existing_alerts.withColumn("was_alert", F.lit(True))
        )

    # If a bucket has both an interval and an existing alert, prefer the interval, which is newer.
    state = F.struct("first_at", idle_since, "status", "assignee_id", "resumed_at")
    buckets = candidates.repartition("ticket_id").groupBy(*IDLE_ALERTS.key)
    buckets = buckets.agg(
        F.min_by(state, "was_alert").alias("state"), F.max("was_alert").alias("was")
    )
    next_update = F.lead("first_at").over(
        Window.partitionBy("ticket_id").orderBy(bucket)
    )
    is_timed_out = F.coalesce("resumed_at", now) > idle_since + patience
    is_idle = F.col("status").isin(*AWAITING_STATUSES) & is_timed_out
    alert_updates = (
        buckets.select(*IDLE_ALERTS.key, "state.*", "was")
        .withColumn("resumed_at", F.least("resumed_at", next_update))
        .withColumn("gone", ~is_idle.eqNullSafe(True))
        .where("was OR NOT gone")
    )
    IDLE_ALERTS.upsert(draft, alert_updates.drop("first_at", "was"), remove="gone")


def _timestamp_literal(text: str | None) -> Column:
    return F.lit(text).cast("timestamp_ntz")
