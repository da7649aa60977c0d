"""Ticket-level predictions.

Each job trains on tickets before a cutoff, saves its model under `root`, and scores later tickets
with the reloaded model. Predictions are returned alongside the actual outcomes.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.analytics.bot import bot_tickets
from ticketloom.config import DEFAULT_CONFIG, ReportConfig
from ticketloom.functions.clock import instant
from ticketloom.models.features import (
    REQUEST_COLUMNS,
    categorical_tokens,
    magnitude,
    request_tokens,
)
from ticketloom.models.token_model import (
    REGRESSOR,
    BINARY_CLASSIFIER,
    MULTICLASS_CLASSIFIER,
    TokenModel,
)
from ticketloom.operators.facts import current_tickets
from ticketloom.operators.scorecards import completed_only
from ticketloom.operators.versions import first_versions
from ticketloom.sources.logs import Logs
from ticketloom.sources.scratch import materialize

_EFFORT_COLUMNS = (
    "reply_minutes",
    "full_resolution_minutes",
    "requester_wait_minutes",
    "replies",
    "reopens",
)


def bad_rating_model(measures: DataFrame, cutoff: datetime, root: str) -> DataFrame:
    """Predict bad rating probability from how a completed ticket was handled, even if unrated."""
    tickets = completed_only(measures).select(
        "ticket_id",
        "solved_at",
        F.when(F.col("score").isin("good", "bad"), F.col("score") == "bad").alias(
            "is_bad"
        ),
        F.concat(
            categorical_tokens(
                "tier", "assignee_group", "channel", "priority", "ticket_type"
            ),
            *map(magnitude, _EFFORT_COLUMNS),
        ).alias("tokens"),
    )
    is_holdout = F.col("solved_at") >= instant(cutoff)
    scored = _backtest(
        BINARY_CLASSIFIER, tickets, F.col("is_bad").cast("double"), is_holdout, root
    )
    return scored.select(
        "ticket_id", "is_bad", F.col("estimate").alias("bad_probability")
    )


def resolution_time_model(
    measures: DataFrame, ticket_log: DataFrame, cutoff: datetime, root: str
) -> DataFrame:
    """Predict business hours to resolution using only a ticket's first version.

    The label is log-transformed so that a few very slow tickets do not dominate the fit.
    """
    hours = F.col("full_resolution_hours")
    outcomes = measures.select(
        "ticket_id",
        "created_at",
        "solved_at",
        F.when(F.col("completed") & (hours >= 0), hours).alias("actual_hours"),
    )
    tokens = F.concat(
        request_tokens(),
        categorical_tokens("group_id", "organization_id", "assignee_id"),
    )
    tickets = _with_arrival_tokens(outcomes, ticket_log, tokens)
    label = F.when(F.col("solved_at") < instant(cutoff), F.log1p("actual_hours"))
    scored = _backtest(
        REGRESSOR, tickets, label, F.col("created_at") >= instant(cutoff), root
    )
    predicted = F.greatest(F.expm1("estimate"), F.lit(0.0))
    return scored.select(
        "ticket_id", "actual_hours", predicted.alias("predicted_hours")
    )


def bot_escalation_model(
    logs: Logs, cutoff: datetime, root: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Predict the probability of escalation to a human, from the ticket as of bot assignment."""
    tickets = (
        bot_tickets(logs, *REQUEST_COLUMNS, "group_id", config=config)
        .select("ticket_id", "escalated", "assignment.*")
        .withColumn(
            "tokens", F.concat(request_tokens(), categorical_tokens("group_id"))
        )
        .select("ticket_id", "escalated", "updated_at", "tokens")
    )
    is_holdout = F.col("updated_at") >= instant(cutoff)
    scored = _backtest(
        BINARY_CLASSIFIER, tickets, F.col("escalated").cast("double"), is_holdout, root
    )
    return scored.selectExpr(
        "ticket_id", "escalated", "estimate AS escalation_probability"
    )


def queue_routing_model(
    ticket_log: DataFrame, cutoff: datetime, root: str
) -> DataFrame:
    """Predict a ticket's final queue from the request attributes in its first version."""
    outcomes = current_tickets(ticket_log).select("ticket_id", "created_at", "group_id")
    tickets = _with_arrival_tokens(outcomes, ticket_log, request_tokens())
    is_holdout = F.col("created_at") >= instant(cutoff)
    scored = _backtest(
        MULTICLASS_CLASSIFIER,
        tickets,
        F.col("group_id").cast("string"),
        is_holdout,
        root,
    )
    predicted = F.col("estimate").cast("bigint")
    return scored.select("ticket_id", "group_id", predicted.alias("predicted_group_id"))


def _with_arrival_tokens(
    tickets: DataFrame, ticket_log: DataFrame, tokens: Column
) -> DataFrame:
    """Add `tokens` from each ticket's first timestamped version, or an empty array if none exists."""
    initial_tokens = first_versions(ticket_log).select(
        F.col("id").alias("ticket_id"), tokens.alias("tokens")
    )
    joined = tickets.join(initial_tokens, "ticket_id", "left")
    return joined.withColumn(
        "tokens", F.coalesce("tokens", F.array().cast("array<string>"))
    )


def _backtest(
    model: TokenModel, tickets: DataFrame, label: Column, is_holdout: Column, root: str
) -> DataFrame:
    """Train on labeled tickets outside the holdout set, then score all holdout tickets."""
    tickets = materialize(tickets.where(is_holdout | label.isNotNull()))
    model.fit(tickets.where(~is_holdout).withColumn("label", label), root)
    return model.score(tickets.where(is_holdout), root)
