"""Reply and resolution SLA deadlines and breaches, based on each queue's business calendar."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.clock import HOUR, instant, seconds_between
from ticketloom.functions.json_text import number_member

_REFERENCE_MONDAY = date(1970, 1, 5)
_WORKING_DAYS = 5
_MICROSECONDS_PER_SECOND = 1_000_000
_ONE_MICROSECOND = timedelta(microseconds=1)


@dataclass(frozen=True)
class BusinessCalendar:
    """Business hours in local time, Monday to Friday, excluding local holidays.

    Clock changes such as DST transitions must not fall within business hours.
    """

    zone: str
    opens: float = 9
    closes: float = 17
    holidays: frozenset[date] = frozenset()

    def deadline(self, start: Column, hours: Column) -> dict[str, Column]:
        """Build expressions for `due_at`, the first UTC time `hours` business hours after `start`.

        Add them as columns in order, since each references earlier ones by name. In a single nested
        expression, intermediate results would be recomputed for every reference and every holiday.

        Business days are indexed consecutively, so the deadline needs no iteration over days.
        """
        utc, zone = F.lit("UTC"), F.lit(self.zone)
        open_us, close_us = (
            round(hour * HOUR * _MICROSECONDS_PER_SECOND)
            for hour in (self.opens, self.closes)
        )
        local_start = F.col("_local")
        required_us = F.col("_needed")
        day_offset = F.col("_days_later")
        day = local_start.cast("date")
        weeks = F.floor(F.datediff(day, F.lit(_REFERENCE_MONDAY)) / 7)
        time_of_day_us = F.rint(
            seconds_between(day.cast("timestamp_ntz"), local_start)
            * _MICROSECONDS_PER_SECOND
        )
        is_business_day = (F.weekday(day) < _WORKING_DAYS) & ~day.isin(
            list(self.holidays)
        )
        elapsed_us = F.when(
            is_business_day,
            F.least(F.greatest(time_of_day_us, F.lit(open_us)), F.lit(close_us))
            - open_us,
        )
        due_day = self._open_day(F.col("_due_day_number")).cast("timestamp_ntz")
        due_time_us = (open_us + required_us - day_offset * (close_us - open_us)).cast(
            "bigint"
        )
        return {
            "_local": F.convert_timezone(utc, zone, start),
            "_weekdays": weeks * _WORKING_DAYS
            + F.least(F.weekday(day), F.lit(_WORKING_DAYS)),
            "_needed": elapsed_us.otherwise(0)
            + F.round(hours * HOUR * _MICROSECONDS_PER_SECOND),
            "_days_later": F.ceil(required_us / (close_us - open_us)) - 1,
            "_due_day_number": self._open_days_before(F.col("_weekdays")) + day_offset,
            "due_at": F.convert_timezone(
                zone, utc, due_day + due_time_us * _ONE_MICROSECOND
            ),
        }

    def _open_days_before(self, weekday_index: Column) -> Column:
        """Count the business days before the zero-based `weekday_index`."""
        return weekday_index - _count_below(self._closed_weekdays(), weekday_index)

    def _open_day(self, business_day_index: Column) -> Column:
        """Convert a zero-based business day index to a date."""
        holiday_offsets = [
            index - prior_holidays
            for prior_holidays, index in enumerate(self._closed_weekdays())
        ]
        weekday_index = business_day_index + _count_below(
            holiday_offsets, business_day_index + 1
        )
        days = F.floor(weekday_index / _WORKING_DAYS) * 7 + F.pmod(
            weekday_index, _WORKING_DAYS
        )
        return F.date_add(F.lit(_REFERENCE_MONDAY), days.cast("int"))

    def _closed_weekdays(self) -> list[int]:
        """Return each weekday holiday's index, counted in weekdays from `_REFERENCE_MONDAY`."""
        week_day_pairs = sorted(
            divmod((holiday - _REFERENCE_MONDAY).days, 7) for holiday in self.holidays
        )
        return [
            week * _WORKING_DAYS + day
            for week, day in week_day_pairs
            if day < _WORKING_DAYS
        ]


@dataclass(frozen=True)
class ServiceTargets:
    """SLA targets in business `hours` for each duration, with tier and priority multipliers."""

    hours: Mapping[str, float]
    tier_factors: Mapping[str, float] = field(default_factory=dict)
    priority_factors: Mapping[str, float] = field(default_factory=dict)


def service_target_breaches(
    ticket_metrics: DataFrame,
    targets: ServiceTargets,
    default_calendar: BusinessCalendar,
    queue_calendars: Mapping[int, BusinessCalendar],
    as_of: datetime,
) -> DataFrame:
    """Return the deadline and `outcome` per ticket and target, skipping null `created_at`.

    The outcome is 'met' or 'breached' based on elapsed calendar time. If that time is missing, it
    is 'unknown' for a completed ticket, and otherwise 'overdue' or 'running' at `as_of`. No status
    pauses the SLA timer. Queues missing from `queue_calendars` use `default_calendar`.
    """
    factor = _lookup_factor("tier", targets.tier_factors) * _lookup_factor(
        "priority", targets.priority_factors
    )
    target_structs = [
        F.struct(
            F.lit(name).alias("target"),
            (hours * factor).alias("target_hours"),
            _minutes_taken(name).alias("taken_minutes"),
        )
        for name, hours in targets.hours.items()
    ]
    created_at = F.col("created_at")
    due_at = F.col("due_at")
    taken_minutes = F.col("taken_minutes")
    deadline_exprs = default_calendar.deadline(created_at, F.col("target_hours"))
    for calendar in dict.fromkeys(queue_calendars.values()):
        queues = [
            queue
            for queue, queue_calendar in queue_calendars.items()
            if queue_calendar == calendar
        ]
        for name, expr in calendar.deadline(created_at, F.col("target_hours")).items():
            deadline_exprs[name] = F.when(
                F.col("group_id").isin(queues), expr
            ).otherwise(deadline_exprs[name])
    outcome = (
        F.when(taken_minutes * 60 <= seconds_between(created_at, due_at), "met")
        .when(taken_minutes.isNotNull(), "breached")
        .when(F.col("completed"), "unknown")
        .when(due_at < instant(as_of), "overdue")
        .otherwise("running")
    )
    output_cols = (
        "ticket_id",
        "target",
        "group_id",
        "target_hours",
        "due_at",
        "taken_minutes",
    )
    ticket_targets = ticket_metrics.where(created_at.isNotNull()).select(
        "ticket_id",
        "group_id",
        created_at,
        "completed",
        F.inline(F.array(*target_structs)),
    )
    ticket_targets = ticket_targets.withColumn(
        "taken_minutes", F.when(taken_minutes >= 0, taken_minutes)
    )
    for name, expr in deadline_exprs.items():
        ticket_targets = ticket_targets.withColumn(name, expr)
    return ticket_targets.select(*output_cols, outcome.alias("outcome"))


def _minutes_taken(duration: str) -> Column:
    minutes = number_member(F.col(f"{duration}_time_in_minutes"), "calendar")
    is_final = F.col("completed") if duration == "full_resolution" else F.lit(True)
    return F.when(is_final, minutes)


def _lookup_factor(column: str, factors: Mapping[str, float]) -> Column:
    cases = (
        F.when(F.col(column) == name, float(factor)) for name, factor in factors.items()
    )
    return F.coalesce(*cases, F.lit(1.0))


def _count_below(numbers: list[int], limit: Column) -> Column:
    return F.size(
        F.filter(F.lit(numbers).cast("array<long>"), lambda number: number < limit)
    )
