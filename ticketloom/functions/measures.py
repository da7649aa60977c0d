"""Shared definitions of the scorecard measures, derived from additive measures.

An additive measure is a count or a sum. It can be partially aggregated before a shuffle, rolled up
from a finer grain, and retracted when a ticket changes. Ratios and means are computed last.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketloom.functions.reuse import built_once
from ticketloom.functions.ticket_fields import minutes_to_hours

# Maps each mean to its source duration. "Last assignment to resolution" uses the agent wait time.
MEAN_DURATIONS = {
    "avg_first_reply_time": "reply",
    "avg_requester_wait_time": "requester_wait",
    "avg_last_assignment_to_resolution_time": "agent_wait",
    "avg_full_resolution_time": "full_resolution",
}
STATUS_COUNTS = ("solved_tickets", "backlog_tickets", "open_tickets", "pending_tickets")
TIER_COUNTS = ("enterprise_tickets", "teams_tickets")
RATING_COUNTS = ("good_ratings", "bad_ratings")
PERCENTAGES = (
    "satisfaction_percentage",
    "percentage_tickets_rated",
    "one_touch_percentage",
)
QUALITY_MEASURES = (*TIER_COUNTS, *RATING_COUNTS, *PERCENTAGES, *MEAN_DURATIONS)
HEADLINE_MEASURES = (
    "solved_tickets",
    "satisfaction_percentage",
    "one_touch_percentage",
    "avg_first_reply_time",
)

# Filter condition for each count. Quality measures include completed tickets only.
_COUNT_CONDITIONS = {
    "tickets": "true",
    "solved_tickets": "completed",
    "open_tickets": "status = 'open'",
    "pending_tickets": "status = 'pending'",
    "enterprise_tickets": "completed AND tier = 'enterprise'",
    "teams_tickets": "completed AND tier = 'teams'",
    "good_ratings": "completed AND score = 'good'",
    "bad_ratings": "completed AND score = 'bad'",
    "unanswered_ratings": "completed AND score = 'offered'",
    "one_touch_tickets": "completed AND replies = 1",
    **{
        f"{d}_count": f"completed AND {d}_minutes IS NOT NULL"
        for d in MEAN_DURATIONS.values()
    },
}
_ADDITIVE_MEASURE_EXPRS = {
    **{
        name: f"if({condition}, 1L, 0L)"
        for name, condition in _COUNT_CONDITIONS.items()
    },
    **{
        f"{d}_sum": f"if(completed, coalesce({d}_minutes, 0), 0)"
        for d in MEAN_DURATIONS.values()
    },
}
ADDITIVE_MEASURES = tuple(_ADDITIVE_MEASURE_EXPRS)


@built_once
def contributions() -> Sequence[Column]:
    """Return a `ticket_measures` row's contribution to each additive measure."""
    return [
        F.expr(f"{expr} AS {name}") for name, expr in _ADDITIVE_MEASURE_EXPRS.items()
    ]


@built_once
def tally_tickets() -> Sequence[Column]:
    """Return the additive measures as aggregates over `ticket_measures`. Spark prunes unused ones."""
    return [
        F.expr(f"sum({expr}) AS {name}")
        for name, expr in _ADDITIVE_MEASURE_EXPRS.items()
    ]


@built_once
def add_tallies(where: str = "true") -> Sequence[Column]:
    """Return aggregates that roll up the additive measures of rows matching `where`."""
    return [
        F.expr(f"sum(if({where}, {name}, 0)) AS {name}") for name in ADDITIVE_MEASURES
    ]


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage, or null (never NaN) when `denominator` is zero."""
    return F.try_divide(numerator, denominator) * 100


def satisfaction_pct(good: Column, bad: Column) -> Column:
    """Return the percentage of submitted ratings that are good."""
    return percentage(good, good + bad)


def rated_pct(good: Column, bad: Column, unanswered: Column) -> Column:
    """Return the percentage of rating requests that were answered."""
    return percentage(good + bad, good + bad + unanswered)


def one_touch_pct(one_touch: Column, solved: Column) -> Column:
    """Return the percentage of solved tickets with exactly one reply.

    Tickets with an unknown reply count stay in the denominator.
    """
    return percentage(one_touch, solved)


def mean_hours(total_minutes: Column, ticket_count: Column) -> Column:
    """Return the mean in hours. Whole minutes sum exactly, so partitioning cannot affect it."""
    return minutes_to_hours(F.try_divide(total_minutes, ticket_count))


@built_once
def measure(name: str) -> Column:
    """Return the expression that computes measure `name` from a row of additive measures."""
    if name in MEAN_DURATIONS:
        duration = MEAN_DURATIONS[name]
        return mean_hours(F.col(f"{duration}_sum"), F.col(f"{duration}_count"))
    if name == "backlog_tickets":
        return F.col("open_tickets") + F.col("pending_tickets")
    if name == "satisfaction_percentage":
        return satisfaction_pct(F.col("good_ratings"), F.col("bad_ratings"))
    if name == "percentage_tickets_rated":
        return rated_pct(
            F.col("good_ratings"), F.col("bad_ratings"), F.col("unanswered_ratings")
        )
    if name == "one_touch_percentage":
        return one_touch_pct(F.col("one_touch_tickets"), F.col("solved_tickets"))
    if name in ADDITIVE_MEASURES:
        return F.col(name)
    raise ValueError(f"unknown measure {name!r}")


def measures(names: Iterable[str]) -> list[Column]:
    """Return the expressions for the given measures, each aliased to its name."""
    return [measure(name).alias(name) for name in names]
