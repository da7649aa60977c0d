"""Aggregate the output of `ticket_measures` into numeric, unrounded weekly scorecards.

Every scorecard is a single aggregation with a map-side combine, so even a group or an agent with
most of the tickets shuffles only one row per task. `within` lists extra grouping columns, to
compute one scorecard per queue, organization or week in the same pass.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.clock import in_window
from ticketloom.functions.measures import (
    QUALITY_MEASURES,
    STATUS_COUNTS,
    measure,
    measures,
    tally_tickets,
)
from ticketloom.functions.reuse import built_once

GROUP_SECTION, AGENT_SECTION = "group", "agent"


def report_scope(tickets: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Filter to tickets solved in the reporting period and unresolved tickets of any age."""
    return tickets.where(
        in_window(F.col("solved_at"), as_of, days) | ~F.col("completed")
    )


def completed_only(tickets: DataFrame) -> DataFrame:
    """Filter to solved or closed tickets."""
    return tickets.where("completed")


def scorecard(
    tickets: DataFrame, group_by: Sequence[str], measure_names: Sequence[str]
) -> DataFrame:
    """Compute the named measures, grouped by the `group_by` columns."""
    return (
        tickets.groupBy(*group_by)
        .agg(*tally_tickets())
        .select(*group_by, *measures(measure_names))
    )


def status_counts(scoped_tickets: DataFrame) -> DataFrame:
    """Count solved, backlog, open and pending tickets per assignee group."""
    return scorecard(scoped_tickets, ["assignee_group"], STATUS_COUNTS)


def group_quality(scoped_tickets: DataFrame) -> DataFrame:
    """Compute quality measures for each assignee group with a completed ticket."""
    return scorecard(
        completed_only(scoped_tickets), ["assignee_group"], QUALITY_MEASURES
    )


def agent_scorecard(scoped_tickets: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute volume and quality per non-null agent name. Agents sharing a name are merged."""
    attributed = completed_only(scoped_tickets).where(F.col("name").isNotNull())
    return scorecard(
        attributed, [*within, "name"], ["solved_tickets", *QUALITY_MEASURES]
    )


def group_scorecard(scoped_tickets: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute volume, backlog and quality for the bot and for the team."""
    aggregated = scoped_tickets.groupBy(*within, "assignee_group").agg(*tally_tickets())
    return aggregated.select(*within, "assignee_group", *group_measures())


@built_once
def group_measures() -> Sequence[Column]:
    """Build a group's measures. With no completed tickets, quality measures (even counts) are null."""
    has_solved = F.col("solved_tickets") > 0
    quality = [
        F.when(has_solved, measure(name)).alias(name) for name in QUALITY_MEASURES
    ]
    return [*measures(STATUS_COUNTS), *quality]


def both_scorecards(scoped_tickets: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute the group and agent scorecards in one pass, keyed by `section` and `label`."""

    def grouping_key(section: str, label_column: str) -> Column:
        return F.struct(
            F.lit(section).alias("section"), F.col(label_column).alias("label")
        )

    group_key = grouping_key(GROUP_SECTION, "assignee_group")
    agent_key = grouping_key(AGENT_SECTION, "name")
    is_attributed = F.col("completed") & F.col("name").isNotNull()
    keys = F.when(is_attributed, F.array(group_key, agent_key)).otherwise(
        F.array(group_key)
    )
    scorecards = (
        scoped_tickets.withColumn("_line", F.explode(keys))
        .groupBy(*within, "_line.section", "_line.label")
        .agg(*tally_tickets())
        .select(*within, "section", "label", *group_measures())
    )
    is_group = F.col("section") == GROUP_SECTION
    backlog_columns = ("backlog_tickets", "open_tickets", "pending_tickets")
    return scorecards.withColumns(
        {name: F.when(is_group, F.col(name)) for name in backlog_columns}
    )
