"""Distributions of reply and resolution times, complementing the scorecard's averages."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.config import DURATIONS
from ticketloom.functions.clock import DAY, instant, seconds_between, week_start
from ticketloom.functions.measures import percentage
from ticketloom.operators.ordered import scan, sum_after, sum_before
from ticketloom.operators.scorecards import completed_only, scorecard

PERCENTILES = (50, 90, 99)
REPLY_TARGET_HOURS = (1, 4, 8, 24)


def duration_percentiles(ticket_metrics: DataFrame) -> DataFrame:
    """Compute exact duration percentiles for completed tickets by assignee group and tier.

    Values are pre-aggregated into a histogram before the shuffle and ranked by cumulative count,
    so no task has to hold all of a group's values in memory.
    """
    group_cols = ["assignee_group", "tier", "duration"]
    durations = _unpivot_durations(
        completed_only(ticket_metrics), group_cols[:2], DURATIONS
    )
    histogram = durations.groupBy(*group_cols, "hours").agg(F.count("*").alias("equal"))
    frequency = F.col("equal")
    ranked = scan(
        histogram,
        group_cols,
        ["hours"],
        below=sum_before(frequency),
        above=sum_after(frequency),
    )
    cumulative_count = F.col("below") + frequency
    total_count = cumulative_count + F.col("above")
    return ranked.groupBy(*group_cols).agg(
        F.sum(frequency).alias("tickets"),
        *(
            F.min(
                F.when(cumulative_count * 100 >= total_count * p, F.col("hours"))
            ).alias(f"p{p}_hours")
            for p in PERCENTILES
        ),
        F.max("hours").alias("max_hours"),
    )


def approx_duration_percentiles(
    ticket_metrics: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Approximate reply and resolution hour percentiles per queue, both weekly and overall.

    The overall row has a null `week_start`. The relative rank error is at most `rank_error`.
    """
    solved = completed_only(ticket_metrics).where(F.col("solved_at").isNotNull())
    weekly = solved.withColumn("week_start", week_start(F.col("solved_at")))
    durations = _unpivot_durations(
        weekly, ["group_id", "week_start"], ["reply", "full_resolution"]
    )
    grain = ["group_id", "duration", "week_start"]
    percentiles = F.percentile_approx(
        "hours", [p / 100 for p in PERCENTILES], round(1 / rank_error)
    )
    aggregated = durations.groupingSets([grain, grain[:2]], *grain).agg(
        F.count("*").alias("tickets"), percentiles.alias("found")
    )
    percentile_cols = [
        F.col("found")[index].alias(f"p{p}_hours")
        for index, p in enumerate(PERCENTILES)
    ]
    return aggregated.select(*grain, "tickets", *percentile_cols)


def first_reply_attainment(
    ticket_metrics: DataFrame, targets: Sequence[int] = REPLY_TARGET_HOURS
) -> DataFrame:
    """Report completed ticket counts and satisfaction by tier and strictest reply target met."""
    targets = sorted(targets)
    bands = [*(f"{target}h" for target in targets), "longer"]
    hours = F.col("reply_hours")
    missed_count = sum((hours > target).cast("int") for target in targets)
    banded = completed_only(ticket_metrics).withColumn("missed", missed_count)
    counts = scorecard(
        banded, ["tier", "missed"], ["tickets", "satisfaction_percentage"]
    )

    tier_window = Window.partitionBy("tier")
    reply_count = F.sum(F.when(F.col("missed").isNotNull(), F.col("tickets")))
    cumulative_pct = percentage(
        reply_count.over(tier_window.orderBy(F.asc_nulls_first("missed"))),
        reply_count.over(tier_window),
    )
    return counts.select(
        "tier",
        F.coalesce(F.get(F.lit(bands), "missed"), F.lit("unknown")).alias("band"),
        "tickets",
        cumulative_pct.alias("cumulative_percentage"),
        "satisfaction_percentage",
    )


def completion_curve(ticket_metrics: DataFrame, as_of: datetime) -> DataFrame:
    """Estimate the share of tickets unfinished after each whole day, per tier (Kaplan-Meier).

    Unfinished tickets are right-censored at `as_of`, so they count as at risk while observed.
    """
    end = F.when(F.col("completed"), F.col("solved_at")).otherwise(instant(as_of))
    age_days = F.floor(seconds_between(F.col("created_at"), end) / DAY).cast("int")
    counts_by_age = (
        ticket_metrics.withColumn("age_days", age_days)
        .where("age_days >= 0")
        .groupBy("tier", "age_days")
        .agg(
            F.count_if("completed").alias("completed_tickets"),
            F.count_if(~F.col("completed")).alias("censored_tickets"),
        )
    )
    tier_window = Window.partitionBy("tier")
    exit_count = F.col("completed_tickets") + F.col("censored_tickets")
    at_risk = F.sum(exit_count).over(tier_window.orderBy(F.desc("age_days")))
    survival_rate = 1 - F.col("completed_tickets") / F.col("at_risk")
    return counts_by_age.select(
        "tier",
        "age_days",
        at_risk.alias("at_risk"),
        "completed_tickets",
        "censored_tickets",
    ).withColumn(
        "unfinished_share",
        F.product(survival_rate).over(tier_window.orderBy("age_days")),
    )


def _unpivot_durations(
    ticket_metrics: DataFrame, id_cols: Sequence[str], durations: Sequence[str]
) -> DataFrame:
    """Return one `(*id_cols, duration, hours)` row per ticket and non-null duration."""
    hours_by_duration = F.map_filter(
        F.map_from_arrays(
            F.lit(list(durations)), F.array(*(f"{d}_hours" for d in durations))
        ),
        lambda _, hours: hours.isNotNull(),
    )
    return ticket_metrics.select(
        *id_cols, F.explode(hours_by_duration).alias("duration", "hours")
    )
