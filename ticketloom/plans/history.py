"""Queries that derive ticket history from the change logs."""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.analytics import agents, backlog, bot, lifecycle
from ticketloom.jobs.maintenance import store_state_history
from ticketloom.plans import inputs
from ticketloom.sources.logs import read_logs


def ticket_state_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store each ticket's status and assignee intervals and return the history table."""
    root = inputs.new_output_folder(spark, "history")
    return store_state_history(inputs.read_ticket_log(spark, folder), root)


def daily_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the historical end-of-day backlog per queue."""
    log_df = inputs.read_ticket_log(spark, folder)
    return backlog.daily_backlog(log_df, inputs.FIRST_DAY, inputs.LAST_DAY)


def weekly_backlog_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly inflow and outflow per queue to explain backlog changes."""
    return backlog.weekly_backlog_flow(inputs.read_ticket_log(spark, folder))


def agent_peak_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the peak number of concurrent open and pending tickets per assignee."""
    return backlog.agent_peak_load(inputs.read_ticket_log(spark, folder))


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize ticket status transitions and their durations."""
    return lifecycle.status_transitions(inputs.read_ticket_log(spark, folder))


def time_in_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the calendar and business hours each ticket spent in unresolved statuses."""
    return lifecycle.time_in_status(
        inputs.read_ticket_log(spark, folder), inputs.HISTORY_END
    )


def reopen_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reopen rate of solved tickets per assignee."""
    return lifecycle.reopen_rates(inputs.read_ticket_log(spark, folder))


def agent_handoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize ticket reassignments between agents."""
    return lifecycle.agent_handoffs(
        inputs.read_ticket_log(spark, folder), inputs.names(spark, folder)
    )


def bot_containment(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize tickets resolved or escalated by the bot, per week and channel."""
    return bot.bot_containment(read_logs(spark, folder))


def solver_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each ticket's assignee at solve time with the assignee credited in the report."""
    return agents.solver_credit(
        inputs.load_measured_facts(spark, folder), read_logs(spark, folder)
    )
