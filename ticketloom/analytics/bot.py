"""What the bot finishes alone and what it passes on to people."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.config import DEFAULT_CONFIG, ReportConfig
from ticketloom.functions.clock import week_start
from ticketloom.functions.measures import percentage, satisfaction_pct
from ticketloom.functions.ticket_fields import is_completed, satisfaction_score
from ticketloom.operators.facts import user_names
from ticketloom.operators.skew import skew_join
from ticketloom.operators.versions import exclude_deleted, version_rank
from ticketloom.sources.logs import Logs
from ticketloom.sources.scratch import materialize


def bot_tickets(
    logs: Logs, *columns: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The undeleted tickets that were first assigned to a user who now has the bot's name.

    `assignment` is a struct of that version's `updated_at` and `columns`, and `escalated` says
    whether anybody else ever held the ticket. Status, channel and rating are the current ones.
    All come from a single pass over the log.
    """
    named_as_bot = user_names(logs.users).where(F.col("name") == config.bot_name)
    # Once stored, the list has a known size, and a short one is joined without a shuffle.
    bots = materialize(named_as_bot.select("assignee_id", F.lit(True).alias("is_bot")))
    assigned = F.col("assignee_id").isNotNull()
    assignment_rank = F.when(assigned & F.col("updated_at").isNotNull(), version_rank())
    if_to_bot = F.when(F.col("is_bot"), F.struct("updated_at", *columns))
    current = F.struct("status", "channel", "satisfaction_rating")
    return (
        skew_join(
            logs.tickets, bots, ["assignee_id"], ["seq"], shaped_like=logs.tickets
        )
        .groupBy(F.col("id").alias("ticket_id"))
        .agg(
            F.min_by(if_to_bot, assignment_rank).alias("assignment"),
            F.bool_or(assigned & F.col("is_bot").isNull()).alias("escalated"),
            F.max_by(current, version_rank()).alias("current"),
        )
        .where(F.col("assignment").isNotNull())
        .select("ticket_id", "assignment", "escalated", "current.*")
        .transform(exclude_deleted)
    )


def bot_containment(logs: Logs, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per week of assignment and channel, the bot's tickets by outcome, and their ratings."""
    escalated = F.col("escalated")
    contained = ~escalated & is_completed(F.col("status"))

    def satisfaction(among: Column) -> Column:
        good, bad = (
            F.count_if(among & (F.col("score") == score)) for score in ("good", "bad")
        )
        return satisfaction_pct(good, bad)

    return (
        bot_tickets(logs, config=config)
        .withColumn("score", satisfaction_score(F.col("satisfaction_rating")))
        .groupBy(
            week_start(F.col("assignment.updated_at")).alias("week_start"), "channel"
        )
        .agg(
            F.count("*").alias("bot_tickets"),
            F.count_if(escalated).alias("escalated_tickets"),
            F.count_if(contained).alias("contained_tickets"),
            percentage(F.count_if(contained), F.count("*")).alias(
                "containment_percentage"
            ),
            satisfaction(contained).alias("contained_satisfaction"),
            satisfaction(escalated).alias("escalated_satisfaction"),
        )
    )
