"""Display formatting for numeric scorecards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.formatting import format_hours, format_percentage
from ticketloom.functions.measures import MEAN_DURATIONS, PERCENTAGES
from ticketloom.operators.ordered import scan, sum_before

# Display labels for all scorecard columns, in report order, and the columns hidden from reports.
LABELS = {
    "assignee_group": "Team",
    "name": "Agent Name",
    "solved_tickets": "Solved Tickets",
    "backlog_tickets": "Backlog Tickets",
    "open_tickets": "Open Tickets",
    "pending_tickets": "Pending Tickets",
    "enterprise_tickets": "Enterprise Tickets",
    "teams_tickets": "Teams Tickets",
    "good_ratings": "Good Ratings",
    "bad_ratings": "Bad Ratings",
    "satisfaction_percentage": "Satisfaction %",
    "percentage_tickets_rated": "% of Tickets Rated",
    "one_touch_percentage": "% of One-Touch Tickets",
    "avg_first_reply_time": "Avg First Reply Time (hrs)",
    "avg_requester_wait_time": "Avg Requester Wait Time (hrs)",
    "avg_last_assignment_to_resolution_time": "Avg Last Assignment to Resolution (hrs)",
    "avg_full_resolution_time": "Avg Full Resolution Time (hrs)",
}
HIDDEN_COLUMNS = (
    "percentage_tickets_rated",
    "avg_requester_wait_time",
    "avg_last_assignment_to_resolution_time",
    "avg_full_resolution_time",
)

_GROUP_ONLY_COLUMNS = (
    "assignee_group",
    "backlog_tickets",
    "open_tickets",
    "pending_tickets",
)
GROUP_COLUMNS = tuple(
    column for column in LABELS if column not in (*HIDDEN_COLUMNS, "name")
)
AGENT_COLUMNS = tuple(
    column for column in LABELS if column not in HIDDEN_COLUMNS + _GROUP_ONLY_COLUMNS
)


def format_measures(scorecard: DataFrame) -> DataFrame:
    """Format any percentage and mean duration columns in the scorecard as strings."""
    formatters = dict.fromkeys(PERCENTAGES, format_percentage)
    formatters |= dict.fromkeys(MEAN_DURATIONS, format_hours)
    columns = [column for column in scorecard.columns if column in formatters]
    return scorecard.withColumns(
        {column: formatters[column](F.col(column)) for column in columns}
    )


def hide_columns(scorecard: DataFrame) -> DataFrame:
    """Drop the measures that are computed but not shown."""
    return scorecard.drop(*HIDDEN_COLUMNS)


def display_labels(scorecard: DataFrame) -> DataFrame:
    """Rename the columns to their display labels."""
    return scorecard.withColumnsRenamed(LABELS)


def order_scorecard(scorecard: DataFrame, key: str) -> DataFrame:
    """Sort by the group or agent name, in code point order."""
    return scorecard.orderBy(key)


def number_rows(scorecards: DataFrame) -> DataFrame:
    """Add a 1-based `row_no` to `both_scorecards` output, per section and ordered by label."""
    numbered = scan(scorecards, ["section"], ["label"], row_no=sum_before(F.lit(1)))
    return numbered.withColumn("row_no", (F.col("row_no") + 1).cast("int"))
