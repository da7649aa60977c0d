"""Scorecards grouped by dimensions other than agent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.analytics.trends import SEGMENT_DIMENSIONS
from ticketloom.functions.measures import (
    HEADLINE_MEASURES,
    add_tallies,
    measures,
    tally_tickets,
)
from ticketloom.operators.scorecards import completed_only, scorecard


def scorecard_cube(measured: DataFrame) -> DataFrame:
    """Aggregate completed tickets by assignee group, tier, channel and priority, with subtotals.

    `rolled_up` is a bitmask of rolled-up dimensions, with the first as the most significant bit.
    Tickets are pre-aggregated so the cube's 16x expansion applies only to the aggregated rows.
    """
    pre_aggregated = (
        completed_only(measured).groupBy(*SEGMENT_DIMENSIONS).agg(*tally_tickets())
    )
    cube = pre_aggregated.cube(*SEGMENT_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rolled_up"), *add_tallies()
    )
    return cube.select("rolled_up", *SEGMENT_DIMENSIONS, *measures(HEADLINE_MEASURES))


def tag_scorecard(measured: DataFrame) -> DataFrame:
    """Aggregate completed tickets by tag, counting each ticket once per distinct tag."""
    tags = F.array_compact(F.array_distinct("tags"))
    tagged = completed_only(measured).withColumn("tag", F.explode(tags))
    return scorecard(tagged, ["tag"], HEADLINE_MEASURES)


def organization_scorecard(measured: DataFrame) -> DataFrame:
    """Summarize each customer organization's full support history, for account reviews.

    Grouping sets aggregate by tier and by requester in one pass, so a large customer's most common
    tier and distinct requester count are computed without collecting its values in a single task.
    """
    by_tier = ["organization_id", "tier"]
    by_requester = ["organization_id", "requester_id"]
    bad_solved_at = F.when(
        F.col("completed") & (F.col("score") == "bad"), F.col("solved_at")
    )
    pre_aggregated = (
        measured.where(F.col("organization_id").isNotNull())
        .groupingSets(
            [by_tier, by_requester], "organization_id", "tier", "requester_id"
        )
        .agg(
            (F.grouping("tier") == 0).alias("by_tier"),
            F.max(bad_solved_at).alias("last_bad"),
            *tally_tickets(),
        )
    )
    tier_sort_key = F.when(
        F.col("tier").isNotNull(), F.struct(-F.col("tickets"), "tier")
    )
    organizations = pre_aggregated.groupBy("organization_id").agg(
        F.count("requester_id").alias("requesters"),
        F.min_by("tier", tier_sort_key).alias("main_tier"),
        F.max("last_bad").alias("last_bad_solved_at"),
        *add_tallies(where="by_tier"),
    )
    return organizations.select(
        "organization_id",
        "tickets",
        "requesters",
        F.col("solved_tickets").alias("completed_tickets"),
        *measures(["backlog_tickets"]),
        "main_tier",
        *measures(["satisfaction_percentage", "avg_full_resolution_time"]),
        "last_bad_solved_at",
    )
