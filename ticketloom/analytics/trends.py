"""Scorecard trends over time."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.functions.clock import date_range, in_window, instant, week_start
from ticketloom.functions.measures import (
    HEADLINE_MEASURES,
    add_tallies,
    measures,
    tally_tickets,
)
from ticketloom.operators.grouping import fill_gaps
from ticketloom.operators.scorecards import agent_scorecard, completed_only, scorecard

SEGMENT_DIMENSIONS = ("assignee_group", "tier", "channel", "priority")


def weekly_agent_scorecards(
    ticket_metrics: DataFrame, report_ends: Sequence[datetime], days: int = 7
) -> DataFrame:
    """Compute the agent scorecard for every report end in a single pass over the tickets.

    Period bounds are inclusive, so a ticket solved exactly at a report end counts in two weeks.
    """
    solved_at = F.col("solved_at")
    bounds = instant(min(report_ends) - timedelta(days=days)), instant(max(report_ends))
    period_ends = F.array(*(instant(end) for end in sorted(set(report_ends))))
    matching_ends = F.filter(period_ends, lambda end: in_window(solved_at, end, days))
    in_range = completed_only(ticket_metrics).where(solved_at.between(*bounds))
    return agent_scorecard(
        in_range.withColumn("report_end", F.explode(matching_ends)), ["report_end"]
    )


def week_over_week_trend(ticket_metrics: DataFrame) -> DataFrame:
    """Compare each assignee group's results per calendar week with the previous week's."""
    solved = completed_only(ticket_metrics).withColumn(
        "week_start", week_start(F.col("solved_at"))
    )
    with_solve_time = solved.where(F.col("solved_at").isNotNull())
    weekly = scorecard(
        with_solve_time, ["assignee_group", "week_start"], HEADLINE_MEASURES
    )
    group_window = Window.partitionBy("assignee_group").orderBy(
        F.unix_date("week_start")
    )
    previous_week_window = group_window.rangeBetween(-7, -7)
    previous_solved = F.coalesce(
        F.max("solved_tickets").over(previous_week_window), F.lit(0)
    )
    return weekly.withColumns(
        {
            "solved_change": F.col("solved_tickets") - previous_solved,
            "previous_satisfaction": F.max("satisfaction_percentage").over(
                previous_week_window
            ),
            "solved_to_date": F.sum("solved_tickets").over(group_window),
        }
    )


def rolling_week_scorecard(
    ticket_metrics: DataFrame, first_end: date, last_end: date, days: int = 7
) -> DataFrame:
    """Compute rolling measures per queue at each midnight from `first_end` to `last_end`.

    Tickets are pre-aggregated by queue and day; only those aggregates are exploded per period.
    """
    solved_at = F.when(F.col("completed"), F.col("solved_at"))
    day = solved_at.cast("date")
    first_matching_end = F.when(solved_at == day.cast("timestamp_ntz"), day).otherwise(
        day + 1
    )
    daily = ticket_metrics.groupBy(
        "group_id", first_matching_end.alias("first"), (day + days).alias("last")
    ).agg(*tally_tickets())
    rolling = (
        daily.withColumn("report_end", F.explode_outer(F.sequence("first", "last")))
        .groupBy("group_id", "report_end")
        .agg(*add_tallies())
        .select("group_id", "report_end", *measures(HEADLINE_MEASURES))
    )
    series = fill_gaps(
        rolling, "group_id", "report_end", date_range(first_end, last_end)
    )
    return series.fillna({"solved_tickets": 0}).withColumn(
        "report_end", F.col("report_end").cast("timestamp_ntz")
    )


def satisfaction_change_drivers(
    ticket_metrics: DataFrame, first_day: date, days: int = 7
) -> DataFrame:
    """Decompose the period-over-period change in satisfaction by segment.

    Compares the `days` days starting on `first_day` with the preceding `days` days. A segment's
    contribution is the decrease in its bad ratings' share of all ratings, in percentage points.
    Within each dimension, the contributions sum to the overall change.
    """
    day_offset = F.datediff(F.col("solved_at").cast("date"), F.lit(first_day))
    rated = completed_only(ticket_metrics).where(
        day_offset.between(-days, days - 1) & F.col("score").isin("good", "bad")
    )
    is_after = day_offset >= 0
    is_bad = F.col("score") == "bad"
    count_conditions = {
        "rated_before": ~is_after,
        "rated_after": is_after,
        "bad_before": is_bad & ~is_after,
        "bad_after": is_bad & is_after,
    }
    segments = (
        rated.groupBy(*SEGMENT_DIMENSIONS)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .unpivot(
            list(count_conditions), list(SEGMENT_DIMENSIONS), "dimension", "segment"
        )
        .groupBy("dimension", "segment")
        .agg(*(F.sum(name).alias(name) for name in count_conditions))
    )
    bad_share_before, bad_share_after = (
        F.try_divide(
            f"bad_{period}",
            F.sum(f"rated_{period}").over(Window.partitionBy("dimension")),
        )
        for period in ("before", "after")
    )
    contribution = (bad_share_before - bad_share_after) * 100
    return segments.select(
        "dimension",
        "segment",
        *count_conditions,
        contribution.alias("contribution_points"),
    )
