"""Queries that fit a model to the logs."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ticketloom.analytics.lifecycle import handoff_counts
from ticketloom.models import agent_scores, completion, forecast, predictions
from ticketloom.plans import inputs
from ticketloom.sources.logs import read_logs

TRAINING_END = datetime(2024, 1, 1)
FORECAST_START = date(2024, 1, 15)


def bad_rating_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict customer dissatisfaction for completed tickets, including unrated ones."""
    root = inputs.new_output_folder(spark, "model")
    return predictions.bad_rating_model(
        inputs.load_measured_facts(spark, folder), TRAINING_END, root
    )


def resolution_time_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each new ticket's resolution time in business hours."""
    return predictions.resolution_time_model(
        inputs.load_measured_facts_without_names(spark, folder),
        inputs.read_ticket_log(spark, folder),
        TRAINING_END,
        inputs.new_output_folder(spark, "model"),
    )


def bot_escalation_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict which bot tickets will be escalated to a human agent."""
    root = inputs.new_output_folder(spark, "model")
    return predictions.bot_escalation_model(
        read_logs(spark, folder), TRAINING_END, root
    )


def queue_routing_model(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a queue for each new ticket."""
    root = inputs.new_output_folder(spark, "model")
    return predictions.queue_routing_model(
        inputs.read_ticket_log(spark, folder), TRAINING_END, root
    )


def ticket_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast daily new ticket volume per queue over a two-week horizon."""
    return forecast.ticket_volume_forecast(
        inputs.tickets(spark, folder), FORECAST_START
    )


def expected_hours_to_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the remaining hours to completion per queue and unresolved status."""
    return completion.expected_hours_to_completion(
        inputs.read_ticket_log(spark, folder)
    )


def handoff_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank agents by the escalations they receive, directly or indirectly."""
    return agent_scores.handoff_rank(
        handoff_counts(inputs.read_ticket_log(spark, folder))
    )


def adjusted_resolution_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate agent resolution times, controlling for queue and customer mix."""
    return agent_scores.adjusted_resolution_speed(
        inputs.load_measured_facts_without_names(spark, folder)
    )


def agent_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster agents into four segments with similar work patterns."""
    return agent_scores.agent_segments(inputs.load_measured_facts(spark, folder))
