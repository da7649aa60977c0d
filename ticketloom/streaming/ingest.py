"""Streaming ingestion jobs that maintain the record tables and the latest ticket versions."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.config import ENTITY_KEYS
from ticketloom.jobs.ingest import append_page_records
from ticketloom.operators.versions import (
    VERSION_ORDER,
    append_batches,
    exclude_deleted,
    latest_tickets,
)
from ticketloom.sources.keyed_table import KeyedTable
from ticketloom.sources.schemas import DEFAULT_SCHEMA, ExportSchema
from ticketloom.sources.store import Draft, Store
from ticketloom.streaming.job import StreamJob

# Deleted tickets are kept as tombstones so that a late-arriving older version cannot restore them.
LATEST_TICKETS = KeyedTable("latest_tickets", ("id",), VERSION_ORDER)


def page_ingest(
    pages: DataFrame, root: str, schema: ExportSchema = DEFAULT_SCHEMA
) -> StreamJob:
    """Append records from incoming pages to one table per entity, excluding free text.

    Invalid pages go to the quarantine table. The job's result is the `ingest_summary`.
    """
    process_batch = partial(append_page_records, schema=schema.without_free_text())
    return StreamJob(pages, root, process_batch, ingest_summary, "append")


def ingest_summary(store: Store) -> DataFrame:
    """Summarize the three record tables by entity and fetch date."""
    records = append_batches(
        *(
            store.read(entity).select(
                F.lit(entity).alias("entity"),
                F.col("fetched_at").cast("date").alias("fetch_date"),
                "page_no",
                F.col(key).alias("key"),
                "updated_at",
            )
            for entity, key in ENTITY_KEYS.items()
        )
    )
    return records.groupBy("entity", "fetch_date").agg(
        F.count("*").alias("records"),
        F.count_distinct("page_no").alias("page_count"),
        F.count_distinct("key").alias("distinct_keys"),
        F.max("updated_at").alias("newest_updated_at"),
    )


def current_tickets(tickets: DataFrame, root: str) -> StreamJob:
    """Maintain each ticket's latest version. Batches are upserted without reading existing rows."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        LATEST_TICKETS.upsert(draft, latest_tickets(batch_df))

    def read_result(store: Store) -> DataFrame:
        return exclude_deleted(LATEST_TICKETS.read(store)).withColumnRenamed(
            "id", "ticket_id"
        )

    return StreamJob(tickets, root, process_batch, read_result, "append")
