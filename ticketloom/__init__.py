"""Support-ticket analytics on Spark: build facts, scorecards and emails from helpdesk exports."""

from ticketloom.config import ReportConfig
from ticketloom.jobs.ingest import export_to_ticket_facts
from ticketloom.jobs.reporting import (
    export_to_weekly_mail,
    replay_report,
    weekly_report,
)
from ticketloom.operators.facts import ticket_facts, ticket_measures
from ticketloom.session import build_session
from ticketloom.sources.logs import Logs, read_logs
from ticketloom.sources.store import Store

__all__ = [
    "Logs",
    "ReportConfig",
    "Store",
    "build_session",
    "export_to_ticket_facts",
    "export_to_weekly_mail",
    "read_logs",
    "replay_report",
    "ticket_facts",
    "ticket_measures",
    "weekly_report",
]
