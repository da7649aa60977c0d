"""Helpdesk domain constants and report configuration."""

from dataclasses import dataclass

# Ticket statuses are matched exactly: "Solved" and "open " match none of these.
COMPLETED_STATUSES = ("solved", "closed")
BACKLOG_STATUSES = ("open", "pending")
UNFINISHED_STATUSES = ("new", "open", "pending", "hold")
DELETED_STATUS = "deleted"

# Customer-written text, always excluded from facts, snapshots and CSV exports.
FREE_TEXT_COLUMNS = ("subject", "raw_subject", "description")

# Durations in a metric set; each source field is named "<duration>_time_in_minutes".
DURATIONS = (
    "reply",
    "first_resolution",
    "full_resolution",
    "agent_wait",
    "requester_wait",
)

# The key column of each entity, which identifies a record across its versions.
ENTITY_KEYS = {"tickets": "id", "metric_sets": "ticket_id", "users": "id"}


@dataclass(frozen=True)
class ReportConfig:
    """Helpdesk-specific report settings.

    Attributes:
        days: Length of the reporting period, counted back from the report end.
        bot_name: Name of the automated assignee, which is reported as a separate group.
        team_name: Name of the group for all other assignees and unassigned tickets.
        tier_field_id: Id of the custom field that holds the customer's tier.
        strict: Fail on unparseable solve times and invalid pages instead of skipping them.
    """

    days: int = 7
    bot_name: str = "Bot"
    team_name: str = "Support Team"
    tier_field_id: int = 9000000001
    strict: bool = False

    def __post_init__(self) -> None:
        if self.days < 1:
            raise ValueError(f"a report covers at least one day, not {self.days}")


DEFAULT_CONFIG = ReportConfig()
