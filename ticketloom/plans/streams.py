"""Queries that replay the stored tables through a streaming job and return its output."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ticketloom.config import ENTITY_KEYS
from ticketloom.operators.versions import VERSION_ORDER
from ticketloom.plans import inputs
from ticketloom.session import concurrently
from ticketloom.sources.logs import Logs, read_log
from ticketloom.streaming import activity, alerts, ingest, scorecard, sessions
from ticketloom.streaming.feeds import replay_log, replay_pages


def stream_page_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream pages into the three entity tables and summarize their contents."""
    page_stream = replay_pages(
        inputs.pages(spark, folder), inputs.new_output_folder(spark, "pages")
    )
    return ingest.page_ingest(page_stream, _root(spark)).catch_up().result()


def stream_current_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the current version of each ticket from the change feed."""
    landing_path = inputs.new_output_folder(spark, "tickets")
    ticket_stream = replay_log(
        inputs.read_ticket_log(spark, folder), landing_path, "tickets"
    )
    current_df = ingest.current_tickets(ticket_stream, _root(spark)).catch_up().result()
    return current_df.select(
        "ticket_id", "seq", "updated_at", "status", "assignee_id", "group_id"
    )


def stream_live_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the group scorecard from all three change feeds."""
    feeds = Logs(**_replay_feeds(spark, folder, **scorecard.REQUIRED_COLUMNS))
    return (
        scorecard.live_scorecard(feeds, _root(spark), inputs.REPORT_END)
        .catch_up()
        .result()
    )


def stream_hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count ticket updates per hour and status, deduplicating redelivered records."""
    feeds = _replay_feeds(spark, folder, tickets=["status"])
    return activity.hourly_activity(feeds["tickets"], _root(spark)).catch_up().result()


def stream_agent_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize ticket activity per assignee."""
    feeds = _replay_feeds(spark, folder, tickets=["assignee_id"])
    return sessions.agent_sessions(feeds["tickets"], _root(spark)).catch_up().result()


def stream_solves_with_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Left join solved-ticket records to the metric records created shortly after them."""
    reply_cols = ["replies", "reply_time_in_minutes"]
    feeds = _replay_feeds(spark, folder, tickets=["status"], metric_sets=reply_cols)
    job = activity.solves_with_metrics(
        feeds["tickets"], feeds["metric_sets"], _root(spark)
    )
    return job.catch_up().result()


def stream_bad_rating_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one alert per ticket that received a bad rating."""
    feeds = _replay_feeds(
        spark, folder, tickets=["assignee_id", "satisfaction_rating", "custom_fields"]
    )
    users_df = read_log(spark, folder, "users")
    return (
        alerts.bad_rating_alerts(feeds["tickets"], users_df, _root(spark))
        .catch_up()
        .result()
    )


def stream_idle_ticket_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert each time a new or open ticket goes 48 hours without an update."""
    feeds = _replay_feeds(spark, folder, tickets=["status", "assignee_id"])
    return alerts.idle_ticket_alerts(feeds["tickets"], _root(spark)).catch_up().result()


def _replay_feeds(
    spark: SparkSession, folder: str, **columns: Sequence[str]
) -> dict[str, DataFrame]:
    """Replay all rows of the given logs, selecting only the key, ordering and requested columns."""

    def replay_entity(entity: str) -> DataFrame:
        required_cols = ENTITY_KEYS[entity], *VERSION_ORDER, *columns[entity]
        log_df = read_log(spark, folder, entity).select(*required_cols)
        return replay_log(log_df, inputs.new_output_folder(spark, entity), entity)

    streams = concurrently(
        spark, (partial(replay_entity, entity) for entity in columns)
    )
    return dict(zip(columns, streams, strict=True))


def _root(spark: SparkSession) -> str:
    return inputs.new_output_folder(spark, "stream")
