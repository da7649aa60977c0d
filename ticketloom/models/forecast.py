"""Forecasts of new ticket volume per queue, for staffing."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.analytics.demand import daily_volume
from ticketloom.operators.grouping import fill_gaps
from ticketloom.sources.scratch import materialize

# Half-lives of the exponential recency weights: one for the overall trend and weekday
# seasonality, and one for each queue's share of the volume.
_TREND_HALF_LIFE_DAYS = 180
_SHARE_HALF_LIFE_DAYS = 28

# Floor on the trend, as a fraction of baseline volume, so a downward trend cannot reach zero.
_MIN_TREND = 0.1

# Prior strength: tickets a queue needs on a weekday for its seasonality to outweigh the global one.
_WEEKDAY_PRIOR_TICKETS = 500


def ticket_volume_forecast(
    tickets: DataFrame, start_date: date, horizon_days: int = 14
) -> DataFrame:
    """Forecast `horizon_days` from `start_date` using all earlier days, alongside actual counts.

    Individual queues are too noisy to fit separate trends. A linear trend and weekday seasonality
    are fitted to total volume, which is then allocated by each queue's recent share.
    """
    is_history = F.col("day") < start_date
    volume = materialize(daily_volume(tickets))
    flagged_volume = volume.withColumn(
        "known", F.bool_or(is_history).over(Window.partitionBy("group_id"))
    )
    [history_days] = (
        volume.where(is_history)
        .agg(F.max(F.datediff(F.lit(start_date), "day")))
        .first()
    )
    end_date = start_date + timedelta(horizon_days - 1)
    date_range = F.sequence(
        F.date_sub(F.lit(start_date), history_days or 0), F.lit(end_date)
    )
    series = materialize(
        fill_gaps(
            flagged_volume.where("known").drop("known"), "group_id", "day", date_range
        )
        .fillna({"tickets": 0})
        .withColumns(
            {"lead": F.datediff("day", F.lit(start_date)), "weekday": F.weekday("day")}
        )
    )

    weight = F.when(is_history, F.pow(2, F.col("lead") / _SHARE_HALF_LIFE_DAYS))
    observed = F.sum(weight * F.col("tickets"))
    expected = F.sum(weight * F.col("overall"))
    queue_window = Window.partitionBy("group_id")
    queue_weekday_window = Window.partitionBy("group_id", "weekday")
    queue_share = F.try_divide(observed.over(queue_window), expected.over(queue_window))
    weekday_factor = (observed.over(queue_weekday_window) + _WEEKDAY_PRIOR_TICKETS) / (
        queue_share * expected.over(queue_weekday_window) + _WEEKDAY_PRIOR_TICKETS
    )
    forecast = F.coalesce(F.col("overall") * queue_share * weekday_factor, F.lit(0.0))
    return (
        series.join(_fit_overall_trend(series), "lead", "left")
        .withColumn("forecast_tickets", forecast)
        .where(~is_history)
        .selectExpr(
            "group_id",
            "day AS forecast_date",
            "tickets AS actual_tickets",
            "forecast_tickets",
        )
    )


def _fit_overall_trend(series: DataFrame) -> DataFrame:
    """Estimate total volume across queues for each `lead` using recency-weighted least squares."""
    lead = F.col("lead")
    weight = F.when(lead < 0, F.pow(2, lead / _TREND_HALF_LIFE_DAYS))
    weekday_window = Window.partitionBy("weekday")
    weighted_sum, total_weight = (
        F.sum(term).over(weekday_window) for term in (weight * F.col("total"), weight)
    )
    totals = series.groupBy("lead", "weekday").agg(F.sum("tickets").alias("total"))
    totals = totals.withColumn("usual", F.try_divide(weighted_sum, total_weight))

    deseasonalized = F.try_divide("total", "usual")
    moments = (lead, deseasonalized, lead * deseasonalized, F.pow(lead, 2))
    means = [F.try_divide(F.sum(weight * moment), F.sum(weight)) for moment in moments]
    history = totals.where((lead < 0) & deseasonalized.isNotNull())
    num_days, x, y, xy, xx = history.agg(F.count("*"), *means).first()
    trend = F.lit(1.0)
    if num_days > 1 and xx > x * x:
        trend = F.greatest(
            y + (xy - x * y) / (xx - x * x) * (lead - x), F.lit(_MIN_TREND)
        )
    return totals.select("lead", (F.col("usual") * trend).alias("overall"))
