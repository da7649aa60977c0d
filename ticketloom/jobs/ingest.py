"""Ingest export pages: validate them, flatten their records and build ticket facts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.config import ENTITY_KEYS
from ticketloom.operators import members
from ticketloom.operators import pages as page_steps
from ticketloom.operators.facts import ticket_facts
from ticketloom.session import concurrently
from ticketloom.sources.exports import SNAPSHOT_TABLE, snapshot_facts, write_facts_csv
from ticketloom.sources.schemas import DEFAULT_SCHEMA, ExportSchema
from ticketloom.sources.scratch import Scratch
from ticketloom.sources.store import Draft, Store

QUARANTINE_TABLE = "quarantine"
VALIDATION_TABLE = "page_verdicts"


class InvalidPageError(ValueError):
    """Raised in strict mode when an HTTP 200 response is malformed or has no tickets."""


def validate_pages(pages: DataFrame, root: str) -> DataFrame:
    """Store and return each page's validation result; quarantine pages that cannot be loaded."""
    spark = pages.sparkSession
    with Scratch(spark, "pages") as scratch, Store(spark, root).commit() as draft:
        summaries = scratch.keep(
            page_steps.page_summaries(page_steps.judge_pages(pages))
        )
        draft.replace(QUARANTINE_TABLE, page_steps.rejected_pages(summaries))
        return draft.replace(VALIDATION_TABLE, summaries.drop("body"))


def export_to_ticket_facts(
    pages: DataFrame,
    root: str,
    *,
    start_time: int = 0,
    csv_path: str | None = None,
    snapshot_path: str | None = None,
    schema: ExportSchema | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the ticket facts from export pages, store them under `root` and return them.

    Args:
        pages: Landed pages, from `scan_export_pages` or `scan_page_files`.
        root: Root path of the store for the `facts` table and the `quarantine` of rejected pages.
        start_time: Keep only tickets updated since this time, in epoch seconds; 0 keeps all.
        csv_path: Optional path for an additional CSV export of the facts.
        snapshot_path: Optional path for a separate snapshot of the facts.
        schema: The JSON members to keep; widen it to include more or all of them in the facts. It
            is saved in the store and reused by runs that do not specify one.
        strict: Raise `InvalidPageError` on an invalid page. The page is still quarantined, and the
            stored facts are left unchanged.
    """
    spark = pages.sparkSession
    with Scratch(spark, "pages") as scratch, Store(spark, root).commit() as draft:
        schema = (schema or _load_stored_schema(draft)).without_free_text()
        draft.notes["schema"] = schema.to_json()
        parse = (
            members.parse_with_members if schema.all_members else page_steps.parse_pages
        )
        parsed = scratch.keep(parse(pages, schema))
        rejected = draft.replace(QUARANTINE_TABLE, page_steps.rejected_pages(parsed))
        error_message = _format_rejection_error(rejected) if strict else None
        if not error_message:
            facts = draft.replace(
                SNAPSHOT_TABLE, _build_facts(parsed, schema, start_time)
            )
    if error_message:
        raise InvalidPageError(
            f"{error_message}; see the {QUARANTINE_TABLE} table in {root}"
        )
    if csv_path:
        write_facts_csv(facts, csv_path)
    if snapshot_path:
        snapshot_facts(facts, snapshot_path)
    return facts


def load_export_records(
    pages: DataFrame, root: str, load_id: str, schema: ExportSchema = DEFAULT_SCHEMA
) -> Store:
    """Append every record in `pages` to the `tickets`, `users` and `metric_sets` tables.

    Loads are idempotent per `load_id`. A later load may use a wider `schema`.
    """
    store = Store(pages.sparkSession, root)
    if load_id not in store.notes.get("loads", []):
        with store.commit() as draft:
            append_page_records(draft, pages, schema)
            draft.notes.setdefault("loads", []).append(load_id)
    return store


def append_page_records(draft: Draft, pages: DataFrame, schema: ExportSchema) -> None:
    """Parse `pages` once, append the records to the entity tables and quarantine rejected pages."""
    with Scratch(draft.spark, "pages") as scratch:
        parsed = scratch.keep(page_steps.parse_pages(pages, schema))
        tables = {
            entity: page_steps.entity_table(parsed, entity, schema)
            for entity in ENTITY_KEYS
        }
        tables[QUARANTINE_TABLE] = page_steps.rejected_pages(parsed)
        concurrently(
            draft.spark, (partial(draft.journal, *table) for table in tables.items())
        )


def _load_stored_schema(store: Store) -> ExportSchema:
    schema_json = store.notes.get("schema")
    return ExportSchema.from_json(schema_json) if schema_json else DEFAULT_SCHEMA


def _build_facts(parsed: DataFrame, schema: ExportSchema, start_time: int) -> DataFrame:
    if schema.all_members:
        return members.facts_with_members(parsed, schema, start_time)
    return ticket_facts(page_steps.page_logs(parsed, schema), start_time)


def _format_rejection_error(rejected: DataFrame) -> str | None:
    invalid_pages = rejected.where(F.col("verdict").isin(*page_steps.REJECTED_VERDICTS))
    count, first_page_no = invalid_pages.agg(F.count("*"), F.min("page_no")).first()
    return f"{count} broken page(s), the first being {first_page_no}" if count else None
