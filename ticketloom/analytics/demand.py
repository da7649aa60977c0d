"""Support demand analytics: ticket volume, arrival patterns and requester activity."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.functions.clock import date_range
from ticketloom.functions.measures import percentage
from ticketloom.functions.ticket_fields import minutes_to_hours
from ticketloom.operators.grouping import fill_gaps
from ticketloom.sources.scratch import materialize

HOURS_PER_WEEK = 7 * 24

# 2**14 registers: at most 16 KiB per sketch, and a standard error of 0.8 percent.
SKETCH_PRECISION = 14


def arrival_profile(measured: DataFrame) -> DataFrame:
    """Compute ticket volume and mean first reply time per channel and hour of the week."""
    created_at = F.col("created_at")
    hour_of_week = F.weekday(created_at.cast("date")) * 24 + F.hour(created_at)
    hourly_stats = (
        measured.where(created_at.isNotNull())
        .groupBy("channel", hour_of_week.alias("slot"))
        .agg(
            F.count("*").alias("tickets"), F.avg("reply_minutes").alias("reply_minutes")
        )
    )
    all_hours = F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))
    gap_filled = fill_gaps(hourly_stats, "channel", "slot", all_hours).fillna(
        {"tickets": 0}
    )
    total = F.sum("tickets").over(Window.partitionBy("channel"))
    return gap_filled.select(
        "channel",
        (F.col("slot") / 24 + 1).cast("int").alias("weekday_no"),
        (F.col("slot") % 24).alias("hour_no"),
        "tickets",
        percentage(F.col("tickets"), total).alias("share_percentage"),
        minutes_to_hours(F.col("reply_minutes")).alias("avg_first_reply_time"),
    )


def daily_volume(tickets: DataFrame) -> DataFrame:
    """Return `(group_id, day, tickets)` for each queue and day with new tickets."""
    dated = tickets.select(
        "group_id", F.col("created_at").cast("date").alias("day")
    ).dropna()
    return dated.groupBy("group_id", "day").agg(F.count("*").alias("tickets"))


def volume_spikes(
    tickets: DataFrame,
    start_date: date,
    end_date: date,
    baseline_days: int = 28,
    sigmas: int = 3,
) -> DataFrame:
    """Find days when a queue's volume is over `sigmas` standard deviations above its trailing mean.

    The comparison uses exact integer arithmetic, so a day right on the threshold is never flagged.
    """
    days = date_range(start_date - timedelta(days=baseline_days), end_date)
    series = fill_gaps(daily_volume(tickets), "group_id", "day", days).fillna(
        {"tickets": 0}
    )
    baseline_window = (
        Window.partitionBy("group_id").orderBy("day").rowsBetween(-baseline_days, -1)
    )
    count = F.col("tickets").cast("decimal(13,0)")
    total = F.sum(count).over(baseline_window)
    # Scale the excess by `baseline_days` and the variance by its square so both remain integers.
    scaled = series.withColumns(
        {
            "total": total.cast("double"),
            "excess": count * baseline_days - total,
            "variance": F.sum(count * count).over(baseline_window) * baseline_days
            - total * total,
        }
    )
    excess = F.col("excess")
    variance = F.col("variance")
    is_spike = (excess > 0) & (excess * excess > variance * sigmas**2)
    return scaled.where(is_spike & (F.col("day") >= start_date)).select(
        "group_id",
        F.col("day").alias("spike_date"),
        "tickets",
        (F.col("total") / baseline_days).alias("baseline_mean"),
        (F.sqrt(variance) / baseline_days).alias("baseline_stddev"),
        F.try_divide(excess.cast("double"), F.sqrt(variance)).alias("z_score"),
    )


def requester_sketches(tickets: DataFrame) -> DataFrame:
    """Count new tickets and build a HyperLogLog sketch of their requesters per queue and day."""
    return (
        tickets.dropna(subset=["requester_id", "created_at"])
        .groupBy("group_id", F.col("created_at").cast("date").alias("day"))
        .agg(
            F.count("*").alias("tickets"),
            F.hll_sketch_agg("requester_id", SKETCH_PRECISION).alias("requesters"),
        )
    )


def active_requesters(
    sketches: DataFrame,
    start_date: date,
    end_date: date,
    short_days: int = 7,
    long_days: int = 28,
) -> DataFrame:
    """Estimate distinct requesters per queue in two trailing windows from `requester_sketches`."""

    def estimate_distinct(days: int) -> Column:
        merged = F.hll_union_agg(F.when(F.col("age") < days, F.col("requesters")))
        return F.hll_sketch_estimate(merged).alias(f"requesters_{days}d")

    return (
        sketches.where(
            F.col("day").between(start_date - timedelta(days=long_days - 1), end_date)
        )
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(long_days - 1))))
        .withColumn("activity_date", F.date_add("day", "age"))
        .where(F.col("activity_date").between(start_date, end_date))
        .groupBy("group_id", "activity_date")
        .agg(
            F.sum("tickets").alias(f"tickets_{long_days}d"),
            estimate_distinct(short_days),
            estimate_distinct(long_days),
        )
    )


def frequent_ticket_sources(tickets: DataFrame, one_in_n: int = 200) -> DataFrame:
    """Find requesters and organizations that account for at least `1 / one_in_n` of tickets.

    `estimated_tickets` is exact: counts are partially aggregated before the shuffle, so they are
    cheap compared with finding the latest ticket versions.
    """
    sources = tickets.selectExpr(
        "requester_id AS requester", "organization_id AS organization"
    )
    counts = materialize(
        sources.unpivot([], sources.columns, "kind", "source_id")
        .dropna()
        .groupBy("kind", "source_id")
        .agg(F.count("*").alias("estimated_tickets"))
    )
    totals_by_kind = counts.groupBy("kind").agg(
        F.sum("estimated_tickets").alias("total_tickets")
    )
    return counts.join(F.broadcast(totals_by_kind), "kind").where(
        F.col("estimated_tickets") * one_in_n >= F.col("total_tickets")
    )
