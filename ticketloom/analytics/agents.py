"""Agent-level analytics: rankings, confidence intervals, solve attribution and quality checks."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.config import DEFAULT_CONFIG, ReportConfig
from ticketloom.functions.clock import in_window
from ticketloom.functions.measures import percentage
from ticketloom.operators.grouping import top_n_per_key
from ticketloom.operators.ordered import OrderedRows, min_after, join_value_as_of
from ticketloom.operators.scorecards import completed_only
from ticketloom.operators.skew import materialize_if_large, with_group_aggregates
from ticketloom.sources.logs import Logs
from ticketloom.sources.scratch import materialize


def agent_leaderboard(
    measured: DataFrame, max_rank: int = 3, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the top human agents by solved tickets per queue and month; ties share a rank."""
    group_keys = ["month_start", "group_id"]
    counts = (
        completed_only(measured)
        .where(F.col("name") != config.bot_name)
        .withColumn("month_start", F.trunc(F.col("solved_at").cast("date"), "month"))
        .dropna(subset=group_keys)
        .groupBy(*group_keys, "name")
        .agg(F.count("*").alias("solved_tickets"))
    )
    rank = F.rank().over(
        Window.partitionBy(*group_keys).orderBy(F.desc("solved_tickets"))
    )
    return (
        with_group_aggregates(
            counts, group_keys, ["name"], total=F.sum("solved_tickets")
        )
        .withColumn("place", rank)
        .where(F.col("place") <= max_rank)
        .withColumn(
            "share_percentage", percentage(F.col("solved_tickets"), F.col("total"))
        )
        .drop("total")
    )


def agent_satisfaction_intervals(measured: DataFrame, z: float = 1.96) -> DataFrame:
    """Compute each agent's satisfaction and compare its Wilson interval to the overall rate."""
    counts = materialize(
        completed_only(measured)
        .groupBy("name")
        .agg(
            F.count_if(F.col("score").isin("good", "bad")).alias("ratings"),
            F.count_if(F.col("score") == "good").alias("good"),
        )
        .where("ratings > 0")
    )
    overall = counts.agg(percentage(F.sum("good"), F.sum("ratings"))).scalar()
    ratings, good = F.col("ratings"), F.col("good")
    centre = good + z**2 / 2
    margin = z * F.sqrt(good / ratings * (ratings - good) + z**2 / 4)
    lower = F.when(good == 0, 0.0).otherwise(
        percentage(centre - margin, ratings + z**2)
    )
    upper = F.when(good == ratings, 100.0).otherwise(
        percentage(centre + margin, ratings + z**2)
    )
    standing = (
        F.when(lower > overall, "above")
        .when(upper < overall, "below")
        .otherwise("unclear")
    )
    return counts.where(F.col("name").isNotNull()).select(
        "name",
        "ratings",
        percentage(good, ratings).alias("satisfaction_percentage"),
        lower.alias("lower_percentage"),
        upper.alias("upper_percentage"),
        standing.alias("standing"),
    )


def review_sample(
    measured: DataFrame, as_of: datetime, seed: int, sample_size: int = 3, days: int = 7
) -> DataFrame:
    """Randomly sample each agent's tickets solved in the period, for quality review.

    Tickets are ordered by a hash of the seed and ID, so the sample is reproducible on any cluster.
    """
    eligible = completed_only(measured).where(
        F.col("name").isNotNull() & in_window(F.col("solved_at"), as_of, days)
    )
    hash_order = [F.xxhash64(F.lit(seed), "ticket_id"), "ticket_id"]
    sampled = top_n_per_key(
        eligible.select("name", "ticket_id"),
        "name",
        hash_order,
        sample_size,
        "draw_no",
        "eligible_tickets",
    )
    return sampled.select("name", "draw_no", "ticket_id", "eligible_tickets")


def find_duplicate_agent_names(tickets: DataFrame, names: DataFrame) -> DataFrame:
    """Find assignees with the same name in `user_names`, which the agent scorecard merges."""
    ticket_counts = tickets.groupBy("assignee_id").agg(F.count("*").alias("tickets"))
    agents = ticket_counts.join(names.where(F.col("name").isNotNull()), "assignee_id")
    return (
        with_group_aggregates(
            agents,
            ["name"],
            ["assignee_id"],
            namesakes=F.count("*"),
            name_tickets=F.sum("tickets"),
        )
        .where("namesakes > 1")
        .select("assignee_id", "name", "namesakes", "tickets", "name_tickets")
    )


def solver_credit(measured: DataFrame, logs: Logs) -> DataFrame:
    """Join each completed ticket to its assignee and that assignee's name as of the solve time."""
    solves = completed_only(measured).where(F.col("solved_at").isNotNull())
    attributed = solves.select("ticket_id", "solved_at", "assignee_id", "name")
    attributed = join_value_as_of(
        attributed, "ticket_id", "solved_at", logs.tickets, "assignee_id", "solver_id"
    )
    attributed = join_value_as_of(
        attributed, "solver_id", "solved_at", logs.users, "name", "solver_name"
    )
    return attributed.withColumn(
        "reassigned", ~F.col("solver_id").eqNullSafe(F.col("assignee_id"))
    )


def repeat_contacts(measured: DataFrame, days: int = 7) -> DataFrame:
    """Count, per agent, how often the requester created another ticket within `days` of a solve.

    Solve and creation events are sorted together per requester, and each solve looks ahead to the
    next creation. This avoids a self-join on high-volume requesters such as monitoring accounts.
    """
    solved_at = F.when(
        F.col("completed") & F.col("name").isNotNull(), F.col("solved_at")
    )
    creation = F.struct(F.col("created_at").alias("at"), F.lit(False).alias("is_solve"))
    solve = F.struct(solved_at.alias("at"), F.lit(True).alias("is_solve"))
    events = materialize_if_large(
        measured.where(F.col("requester_id").isNotNull())
        .select(
            "requester_id",
            "ticket_id",
            "name",
            "replies",
            F.inline(F.array(creation, solve)),
        )
        .where(F.col("at").isNotNull())
    )
    is_creation = ~F.col("is_solve")
    solves = (
        OrderedRows.by(events, ["requester_id"], ["at", "is_solve", "ticket_id"])
        .look(next_at=min_after(F.when(is_creation, F.col("at"))))
        .look(
            upcoming=min_after(
                F.when(is_creation, F.struct("at", "ticket_id", "next_at"))
            )
        )
        .rows.where("is_solve")
    )

    # Dropping UTC offsets can put a ticket's creation after its own solve; if so, use the next one.
    is_same_ticket = F.col("upcoming.ticket_id") == F.col("ticket_id")
    next_contact_at = F.when(is_same_ticket, F.col("upcoming.next_at")).otherwise(
        F.col("upcoming.at")
    )
    is_repeat = F.coalesce(
        next_contact_at <= F.col("at") + timedelta(days=days), F.lit(False)
    )
    is_one_touch = F.col("replies") == 1
    return solves.groupBy("name").agg(
        F.count("*").alias("solved_tickets"),
        F.count_if(is_repeat).alias("repeated_tickets"),
        F.count_if(is_one_touch).alias("one_touch_tickets"),
        percentage(F.count_if(is_one_touch & ~is_repeat), F.count("*")).alias(
            "first_contact_percentage"
        ),
    )
