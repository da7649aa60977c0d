"""The command line: the batch jobs and the ready-made queries."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ticketloom.config import DEFAULT_CONFIG, ReportConfig
from ticketloom.jobs import erasure, ingest, maintenance, reporting
from ticketloom.operators.facts import ticket_facts
from ticketloom.plans.catalog import all_queries
from ticketloom.session import build_session
from ticketloom.sources import landing
from ticketloom.sources.exports import CSV_TABLE, read_snapshot
from ticketloom.sources.logs import read_logs
from ticketloom.sources.schemas import DEFAULT_SCHEMA, ExportSchema
from ticketloom.sources.store import Store

_FLAG_KWARGS = {"action": "store_true"}
_DATETIME_KWARGS = {"required": True, "type": datetime.fromisoformat}

# Keyword arguments for `add_argument`, keyed by option name.
_OPTIONS = {
    "--pages": {"required": True, "help": "folder of landed export pages"},
    "--one-page-per-file": _FLAG_KWARGS | {"help": "each file is one numbered reply"},
    "--contacts": {"required": True, "help": "folder of landed contact lists"},
    "--data": {
        "required": True,
        "help": "folder that holds the change logs and other tables",
    },
    "--source": {
        "required": True,
        "help": "a store with facts, or a folder of change logs",
    },
    "--store": {"required": True, "help": "the store that the job maintains"},
    "--start-time": {
        "type": int,
        "default": 0,
        "help": "epoch seconds; 0 keeps all tickets",
    },
    "--csv": {"help": "also export the facts as CSV here"},
    "--snapshot": {"help": "also keep a snapshot here"},
    "--ticket-members": {
        "default": "",
        "help": "more members of tickets to keep, as DDL",
    },
    "--metric-members": {
        "default": "",
        "help": "more members of metric sets to keep, as DDL",
    },
    "--all-members": _FLAG_KWARGS
    | {"help": "also keep every member that is found, as JSON"},
    "--load-id": {"required": True, "help": "name of the load; each is merged once"},
    "--as-of": _DATETIME_KWARGS | {"help": "the report end, in ISO-8601"},
    "--first-end": _DATETIME_KWARGS | {"help": "no report end is earlier than this"},
    "--rerun": _FLAG_KWARGS | {"help": "replace periods that are already finished"},
    "--audience": {"required": True, "help": "id of the audience to write to"},
    "--sender": {"required": True, "help": "the From address"},
    "--days": {
        "type": int,
        "default": DEFAULT_CONFIG.days,
        "help": "length of a period",
    },
    "--bot-name": {"default": DEFAULT_CONFIG.bot_name},
    "--team-name": {"default": DEFAULT_CONFIG.team_name},
    "--tier-field-id": {"type": int, "default": DEFAULT_CONFIG.tier_field_id},
    "--strict": _FLAG_KWARGS
    | {"help": "fail on broken pages and unreadable solve times"},
    "--rows": {"type": int, "default": 50, "help": "how many rows to print"},
    "--out": {
        "help": "write the result as Parquet to this new folder instead of printing it"
    },
    "name": {
        "choices": list(all_queries()),
        "metavar": "name",
        "help": "a name from `list`",
    },
}
_PAGE_OPTIONS = (
    "--pages",
    "--one-page-per-file",
    "--ticket-members",
    "--metric-members",
    "--all-members",
)
_REPORT_OPTIONS = (
    "--as-of",
    "--days",
    "--bot-name",
    "--team-name",
    "--tier-field-id",
    "--strict",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    try:
        options.run(options)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        raise SystemExit(f"ticketloom: {error}") from error


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ticketloom", description=__doc__)
    parser.add_argument("--master", help="Spark master; by default the launcher's")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *options: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])

    facts_options = ("--start-time", "--csv", "--snapshot", "--strict")
    mail_options = ("--store", "--contacts", "--sender")
    add_command(
        "mail",
        _queue_mail,
        *_PAGE_OPTIONS,
        *mail_options,
        "--audience",
        *_REPORT_OPTIONS,
    )
    add_command("facts", _build_facts, *_PAGE_OPTIONS, "--store", *facts_options)
    add_command("load", _apply_load, "--data", "--load-id", "--store")
    add_command("erase", _erase, "--data", "--store")
    add_command("report", _show_report, "--source", *_REPORT_OPTIONS, "--out", "--rows")
    add_command(
        "customer-mail",
        _queue_customer_mail,
        "--source",
        *mail_options,
        *_REPORT_OPTIONS,
    )
    add_command(
        "backfill",
        _backfill,
        "--source",
        "--store",
        "--first-end",
        "--rerun",
        *_REPORT_OPTIONS,
    )
    add_command("query", _run_query, "name", "--data", "--out", "--rows")
    add_command("list", _list_queries)
    add_command("unused", _list_unused, "--store")
    return parser


def _queue_mail(options: Namespace) -> None:
    """Go from export pages to the weekly message in the outbox."""
    spark = build_session(options.master)
    outbox = reporting.export_to_weekly_mail(
        _read_pages(spark, options),
        landing.scan_contact_lists(spark, options.contacts),
        options.store,
        as_of=options.as_of,
        sender=options.sender,
        audience_id=options.audience,
        config=_build_config(options),
        schema=_resolve_schema(options),
    )
    subject, recipient_count = outbox.selectExpr("subject", "size(recipients)").first()
    print(
        f"Queued '{subject}' for {recipient_count} recipients; {_quarantine_summary(spark, options.store)}."
    )


def _build_facts(options: Namespace) -> None:
    """Build ticket facts from export pages."""
    spark = build_session(options.master)
    facts = ingest.export_to_ticket_facts(
        _read_pages(spark, options),
        options.store,
        start_time=options.start_time,
        csv_path=options.csv,
        snapshot_path=options.snapshot,
        schema=_resolve_schema(options),
        strict=options.strict,
    )
    print(
        f"Stored {facts.count()} tickets; {_quarantine_summary(spark, options.store)}."
    )
    if options.csv:
        print("The CSV files are in", *Store(spark, options.csv).folders(CSV_TABLE))


def _apply_load(options: Namespace) -> None:
    """Merge newly arrived log records into incrementally kept facts."""
    spark = build_session(options.master)
    logs = read_logs(spark, options.data)
    is_new = maintenance.apply_load(Store(spark, options.store), logs, options.load_id)
    print(f"Load '{options.load_id}' {'is now' if is_new else 'was already'} merged.")


def _erase(options: Namespace) -> None:
    """Copy the ticket and user logs without disabled customers' details."""
    logs = read_logs(build_session(options.master), options.data)
    store = erasure.erase_requesters(logs.tickets, logs.users, options.store)
    for entity in erasure.PII_COLUMNS:
        erased_count = store.read(f"erased_{entity}").count()
        print(
            f"Erased {erased_count} {entity}; the cleaned log is in",
            *store.folders(entity),
        )


def _show_report(options: Namespace) -> None:
    """Print the group table and the agent table, or write both in full."""
    tables = reporting.weekly_report(
        _load_facts(options), options.as_of, _build_config(options)
    ).tables()
    for name, table in zip(("groups", "agents"), tables, strict=True):
        if options.out:
            table.write.parquet(f"{options.out}/{name}")
        else:
            table.show(options.rows, truncate=False)


def _queue_customer_mail(options: Namespace) -> None:
    """Queue for each customer audience the report on its own tickets."""
    facts = _load_facts(options)
    messages = reporting.queue_organization_mail(
        facts,
        landing.scan_contact_lists(facts.sparkSession, options.contacts),
        options.store,
        as_of=options.as_of,
        sender=options.sender,
        config=_build_config(options),
    )
    print(f"Queued {messages.count()} messages.")


def _backfill(options: Namespace) -> None:
    """Store the agent scorecard of every past period."""
    config = _build_config(options)
    period_ends = reporting.get_period_ends(
        options.first_end, options.as_of, config.days
    )
    facts = _load_facts(options)
    history = reporting.backfill_scorecards(
        facts, options.store, period_ends, config, options.rerun
    )
    print(f"The history has {history.count()} rows.")


def _run_query(options: Namespace) -> None:
    """Run a ready-made query."""
    result = all_queries()[options.name](build_session(options.master), options.data)
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(options.rows)


def _list_queries(_: Namespace) -> None:
    """List the ready-made queries."""
    for name, query in all_queries().items():
        print(f"{name:30} {query.__doc__}")


def _list_unused(options: Namespace) -> None:
    """List a store's replaced and abandoned folders."""
    for folder in Store(build_session(options.master), options.store).unused_folders():
        print(folder)


def _read_pages(spark: SparkSession, options: Namespace) -> DataFrame:
    reader = (
        landing.scan_page_files
        if options.one_page_per_file
        else landing.scan_export_pages
    )
    return reader(spark, options.pages)


def _resolve_schema(options: Namespace) -> ExportSchema | None:
    """Return the schema with the requested extra fields, or None to reuse the store's schema."""
    schema = DEFAULT_SCHEMA.widen(options.ticket_members, options.metric_members)
    if options.all_members:
        schema = schema.with_all_members()
    return None if schema == DEFAULT_SCHEMA else schema


def _load_facts(options: Namespace) -> DataFrame:
    store = Store(build_session(options.master), options.source)
    if maintenance.FACTS.name in store:
        return maintenance.FACTS.read(store)
    if store.version:
        return read_snapshot(store.spark, options.source)
    return ticket_facts(read_logs(store.spark, options.source))


def _quarantine_summary(spark: SparkSession, store_path: str) -> str:
    return f"{Store(spark, store_path).read(ingest.QUARANTINE_TABLE).count()} pages quarantined"


def _build_config(options: Namespace) -> ReportConfig:
    return ReportConfig(
        options.days,
        options.bot_name,
        options.team_name,
        options.tier_field_id,
        options.strict,
    )
