"""Analytical queries on the current tickets that complement the weekly report."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from ticketloom.analytics import (
    agents,
    backlog,
    breakdowns,
    demand,
    durations,
    links,
    service_targets,
    trends,
)
from ticketloom.jobs.maintenance import store_requester_sketches
from ticketloom.operators.facts import join_assignee, ticket_measures
from ticketloom.plans import inputs

REVIEW_SEED = 42


def week_over_week_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the bot's and the team's results between consecutive calendar weeks."""
    return trends.week_over_week_trend(inputs.load_measured_facts(spark, folder))


def rolling_week_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each queue's rolling seven-day measures at every midnight, without gaps."""
    end_date_range = inputs.FIRST_REPORT_END.date(), inputs.HISTORY_END.date()
    return trends.rolling_week_scorecard(
        inputs.load_measured_facts_without_names(spark, folder), *end_date_range
    )


def satisfaction_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute this week's change in satisfaction to segments."""
    week_start = inputs.PREVIOUS_REPORT_END.date()
    return trends.satisfaction_change_drivers(
        inputs.load_measured_facts(spark, folder), week_start
    )


def scorecard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the scorecard by assignee group, tier, channel and priority, with all subtotals."""
    return breakdowns.scorecard_cube(inputs.load_measured_facts(spark, folder))


def tag_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ticket volume, reply times and satisfaction per tag."""
    return breakdowns.tag_scorecard(
        inputs.load_measured_facts_without_names(spark, folder)
    )


def organization_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each customer organization's support history."""
    return breakdowns.organization_scorecard(
        inputs.load_measured_facts_without_names(spark, folder)
    )


def agent_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three agents by solved tickets for each queue and month."""
    return agents.agent_leaderboard(inputs.load_measured_facts(spark, folder))


def agent_satisfaction_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Identify agents whose satisfaction differs significantly from the overall rate."""
    tickets = inputs.tickets(spark, folder)
    log = inputs.read_ticket_log(spark, folder)
    with_assignee = join_assignee(tickets, inputs.names(spark, folder), shaped_like=log)
    return agents.agent_satisfaction_intervals(ticket_measures(with_assignee))


def review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly sample three of the week's tickets per agent for quality review."""
    return agents.review_sample(
        inputs.load_measured_facts(spark, folder), inputs.REPORT_END, REVIEW_SEED
    )


def namesake_agents(spark: SparkSession, folder: str) -> DataFrame:
    """Find distinct agents who are merged into one scorecard row because they share a name."""
    return agents.find_duplicate_agent_names(
        inputs.tickets(spark, folder), inputs.names(spark, folder)
    )


def repeat_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each agent's repeat contact rate within seven days of solving a ticket."""
    return agents.repeat_contacts(inputs.load_measured_facts(spark, folder))


def duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact medians and tail percentiles of the five business-time durations."""
    return durations.duration_percentiles(inputs.load_measured_facts(spark, folder))


def approx_duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate weekly and all-time percentiles of reply and resolution hours per queue."""
    return durations.approx_duration_percentiles(
        inputs.load_measured_facts_without_names(spark, folder)
    )


def first_reply_attainment(spark: SparkSession, folder: str) -> DataFrame:
    """Measure first replies within 1, 4, 8 and 24 business hours, per tier."""
    return durations.first_reply_attainment(
        inputs.load_measured_facts_without_names(spark, folder)
    )


def completion_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each tier's tickets still unresolved after each day."""
    facts = inputs.load_measured_facts_without_names(spark, folder)
    return durations.completion_curve(facts, inputs.HISTORY_END)


def backlog_ageing(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each queue's backlog by age."""
    return backlog.backlog_ageing(inputs.tickets(spark, folder), inputs.HISTORY_END)


def oldest_backlog_per_agent(spark: SparkSession, folder: str) -> DataFrame:
    """Return each assignee's five oldest open or pending tickets."""
    tickets = inputs.tickets(spark, folder)
    return backlog.oldest_backlog_per_agent(tickets, inputs.names(spark, folder))


def arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize ticket arrivals and reply times by channel and time of week."""
    return demand.arrival_profile(
        inputs.load_measured_facts_without_names(spark, folder)
    )


def volume_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect daily ticket volume spikes per queue, once four weeks of history are available."""
    first_day = inputs.FIRST_DAY + timedelta(weeks=4)
    return demand.volume_spikes(
        inputs.tickets(spark, folder), first_day, inputs.LAST_DAY
    )


def approx_active_requesters(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily sketches and use them to estimate 7- and 28-day active requesters per queue."""
    output_folder = inputs.new_output_folder(spark, "sketches")
    sketches = store_requester_sketches(inputs.tickets(spark, folder), output_folder)
    return demand.active_requesters(sketches, inputs.FIRST_DAY, inputs.LAST_DAY)


def frequent_ticket_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Find requesters and organizations that account for at least 0.5% of all tickets."""
    return demand.frequent_ticket_sources(inputs.tickets(spark, folder))


def followup_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each ticket to the root of its follow-up chain."""
    return links.followup_chains(inputs.tickets(spark, folder))


def linked_ticket_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Group linked tickets into cases, to measure outage size and count distinct issues."""
    return links.linked_ticket_cases(inputs.tickets(spark, folder))


def service_target_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ticket's reply and resolution SLA deadlines and outcomes in business time."""
    holidays = frozenset({date(2023, 12, 25), date(2024, 1, 1)})
    new_york_calendar = service_targets.BusinessCalendar(
        "America/New_York", holidays=holidays
    )
    return service_targets.service_target_breaches(
        inputs.load_measured_facts_without_names(spark, folder),
        service_targets.ServiceTargets(
            {"reply": 4, "full_resolution": 24}, {"enterprise": 0.5}, {"urgent": 0.5}
        ),
        service_targets.BusinessCalendar("Europe/Berlin", holidays=holidays),
        dict.fromkeys((81000000000, 81000000011, 81000000022), new_york_calendar),
        inputs.HISTORY_END,
    )
