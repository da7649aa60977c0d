"""Derive status flags, ratings, durations and assignee groups from raw ticket fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketloom.config import (
    BACKLOG_STATUSES,
    COMPLETED_STATUSES,
    DEFAULT_CONFIG,
    DELETED_STATUS,
    ReportConfig,
)
from ticketloom.functions import json_text


def is_completed(status: Column) -> Column:
    """Return whether the status is solved or closed; never null."""
    return F.coalesce(status.isin(*COMPLETED_STATUSES), F.lit(False))


def is_backlog(status: Column) -> Column:
    """Return whether the status is open or pending; never null.

    New and on-hold tickets are unresolved but do not count as backlog.
    """
    return F.coalesce(status.isin(*BACKLOG_STATUSES), F.lit(False))


def is_deleted(status: Column) -> Column:
    """Return whether the status is deleted; never null."""
    return status.eqNullSafe(DELETED_STATUS)


def satisfaction_score(rating: Column) -> Column:
    """Extract the `score` from a rating object, such as 'good', 'bad' or 'offered'."""
    return json_text.string_member(rating, "score")


def business_minutes(duration: Column) -> Column:
    """Extract the minutes within business hours from a duration object."""
    return json_text.number_member(duration, "business")


def minutes_to_hours(minutes: Column) -> Column:
    """Convert minutes to fractional hours."""
    return minutes / 60


def assignee_group(name: Column, config: ReportConfig = DEFAULT_CONFIG) -> Column:
    """Return the bot name for the bot, and the team name for any other or null assignee."""
    return F.when(name == config.bot_name, config.bot_name).otherwise(config.team_name)
