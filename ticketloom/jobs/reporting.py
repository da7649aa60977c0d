"""Build the weekly report tables, queue report emails and backfill scorecard history."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.analytics.trends import weekly_agent_scorecards
from ticketloom.config import DEFAULT_CONFIG, ReportConfig
from ticketloom.functions.clock import instant, format_timestamp
from ticketloom.jobs.ingest import export_to_ticket_facts
from ticketloom.operators import display, mail, scorecards
from ticketloom.operators.facts import ticket_measures
from ticketloom.sources.exports import read_snapshot
from ticketloom.sources.schemas import ExportSchema
from ticketloom.sources.scratch import materialize
from ticketloom.sources.store import Store

OUTBOX_TABLE = "outbox"
ORGANIZATION_OUTBOX_TABLE = "organization_outbox"
HISTORY_TABLE = "agent_history"

# Formatted measures are renamed so that the string columns are not mistaken for numeric ones.
_TEXT_COLUMNS = {
    "satisfaction_percentage": "satisfaction",
    "one_touch_percentage": "one_touch",
    "avg_first_reply_time": "first_reply_hours",
}


@dataclass(frozen=True)
class WeeklyReport:
    """Results for one period. `cards` holds both numeric scorecards; the methods format them."""

    cards: DataFrame

    def tables(self) -> tuple[DataFrame, DataFrame]:
        """Return the formatted group and agent tables, computed in one pass over the tickets."""
        formatted = display.format_measures(materialize(self.cards))

        def build_table(section: str, columns: Sequence[str]) -> DataFrame:
            df = formatted.where(F.col("section") == section).withColumnRenamed(
                "label", columns[0]
            )
            ordered = display.order_scorecard(df.select(*columns), columns[0])
            return display.display_labels(ordered)

        return (
            build_table(scorecards.GROUP_SECTION, display.GROUP_COLUMNS),
            build_table(scorecards.AGENT_SECTION, display.AGENT_COLUMNS),
        )

    def rows(self) -> DataFrame:
        """Return both tables as one DataFrame with `section`, `label` and `row_no` columns."""
        formatted = display.format_measures(display.hide_columns(self.cards))
        formatted = formatted.withColumnsRenamed(_TEXT_COLUMNS)
        section, label, *measure_columns = formatted.columns
        return display.number_rows(formatted).select(
            section, label, "row_no", *measure_columns
        )


def weekly_report(
    facts: DataFrame, as_of: datetime, config: ReportConfig = DEFAULT_CONFIG
) -> WeeklyReport:
    """Build the report for the `config.days` up to `as_of`, a wall-clock time like the solve times.

    `as_of` only sets the period. Tickets use their state in `facts`, not a point-in-time state.
    """
    return WeeklyReport(_build_scorecards(facts, as_of, config))


def replay_report(
    spark: SparkSession,
    snapshot_path: str,
    as_of: datetime,
    config: ReportConfig = DEFAULT_CONFIG,
) -> WeeklyReport:
    """Rebuild the report from a snapshot without reading the source."""
    return weekly_report(read_snapshot(spark, snapshot_path), as_of, config)


def queue_weekly_mail(
    facts: DataFrame,
    contact_lists: DataFrame,
    root: str,
    *,
    as_of: datetime,
    sender: str,
    audience_id: str,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write the report to the outbox as one message to an audience, and return that message.

    The outbox holds one message per `report_end`. A rerun overwrites only that week's message.
    """
    audience = contact_lists.where(F.col("audience_id") == audience_id)
    cards = _build_scorecards(facts, as_of, config)
    message = mail.weekly_message(cards, audience, sender, as_of, config.days)
    return _replace_weeks(
        Store(facts.sparkSession, root), OUTBOX_TABLE, message, [as_of]
    )


def export_to_weekly_mail(
    pages: DataFrame,
    contact_lists: DataFrame,
    root: str,
    *,
    as_of: datetime,
    sender: str,
    audience_id: str,
    config: ReportConfig = DEFAULT_CONFIG,
    schema: ExportSchema | None = None,
) -> DataFrame:
    """Run the weekly pipeline: build and store the facts from export pages, then queue the email.

    If `schema` is omitted, the schema from the store's last build is reused.
    """
    facts = export_to_ticket_facts(pages, root, schema=schema, strict=config.strict)
    return queue_weekly_mail(
        facts,
        contact_lists,
        root,
        as_of=as_of,
        sender=sender,
        audience_id=audience_id,
        config=config,
    )


def queue_organization_mail(
    facts: DataFrame,
    contact_lists: DataFrame,
    root: str,
    *,
    as_of: datetime,
    sender: str,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Queue a report for each customer audience, covering only its own organization's tickets."""
    customer_facts = facts.where(F.col("organization_id").isNotNull())
    cards = _build_scorecards(customer_facts, as_of, config, within=["organization_id"])
    messages = mail.organization_messages(
        cards, contact_lists, sender, as_of, config.days
    )
    store = Store(facts.sparkSession, root)
    return _replace_weeks(store, ORGANIZATION_OUTBOX_TABLE, messages, [as_of])


def get_period_ends(
    earliest: datetime, latest: datetime, days: int = 7
) -> list[datetime]:
    """Return consecutive period ends up to and including `latest`, none before `earliest`."""
    if earliest > latest:
        raise ValueError(
            f"the first report end, {earliest}, is after the last, {latest}"
        )
    period = timedelta(days=days)
    return [
        latest - offset * period
        for offset in range((latest - earliest) // period, -1, -1)
    ]


def backfill_scorecards(
    facts: DataFrame,
    root: str,
    report_ends: Sequence[datetime],
    config: ReportConfig = DEFAULT_CONFIG,
    rerun: bool = False,
) -> DataFrame:
    """Write the agent scorecard for each report end to the history table, and return that table.

    Weeks recorded as completed are skipped, or overwritten if `rerun` is set. Pending weeks are
    computed in one pass; weeks not in `report_ends` are left unchanged.
    """
    store = Store(facts.sparkSession, root)
    completed = store.notes.get(HISTORY_TABLE, [])
    pending = [
        end for end in report_ends if rerun or format_timestamp(end) not in completed
    ]
    if pending:
        cards = weekly_agent_scorecards(
            ticket_measures(facts, config), pending, config.days
        )
        _replace_weeks(store, HISTORY_TABLE, cards, pending)
    return store.read(HISTORY_TABLE)


def _build_scorecards(
    facts: DataFrame, as_of: datetime, config: ReportConfig, within: Sequence[str] = ()
) -> DataFrame:
    scoped = scorecards.report_scope(ticket_measures(facts, config), as_of, config.days)
    return scorecards.both_scorecards(scoped, within)


def _replace_weeks(
    store: Store, table: str, df: DataFrame, report_ends: Sequence[datetime]
) -> DataFrame:
    """Overwrite the given `report_end` partitions, mark them completed and return their rows."""
    weeks = [format_timestamp(end) for end in report_ends]
    with store.commit() as draft:
        draft.replace_partitions(table, df, "report_end", weeks)
        draft.notes[table] = sorted({*draft.notes.get(table, []), *weeks})
    return store.read(table).where(F.col("report_end").isin(*map(instant, report_ends)))
