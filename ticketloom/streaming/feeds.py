"""Streaming file sources, and helpers that replay stored tables through them."""

import math

from pyspark.sql import DataFrame, SparkSession

from ticketloom.operators.versions import drop_free_text
from ticketloom.session import configure_session
from ticketloom.sources.landing import (
    write_landing_json,
    read_landed_pages,
    scan_export_pages,
)
from ticketloom.sources.schemas import DEFAULT_SCHEMA, ExportSchema

# Cap the micro-batch size so that a job catching up after downtime commits incrementally.
FILES_PER_BATCH = 2_000


def stream_log(
    spark: SparkSession,
    folder: str,
    entity: str,
    files_per_batch: int = FILES_PER_BATCH,
    schema: ExportSchema = DEFAULT_SCHEMA,
) -> DataFrame:
    """Stream one change log from incoming Parquet files, without reading free-text columns."""
    reader = configure_session(spark).readStream.schema(
        schema.without_free_text().log(entity)
    )
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def stream_pages(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream incoming export pages, with the same schema as `scan_export_pages`."""
    reader = configure_session(spark).readStream.option(
        "maxFilesPerTrigger", files_per_batch
    )
    return read_landed_pages(reader, folder)


def replay_log(
    log: DataFrame, folder: str, entity: str, num_batches: int = 3
) -> DataFrame:
    """Write a stored log to a new `folder` and stream it in about `num_batches` micro-batches."""
    records = drop_free_text(log)
    records.write.option(
        "maxRecordsPerFile", _get_batch_size(log.count(), num_batches)
    ).parquet(folder)
    files = log.sparkSession.read.schema(records.schema).parquet(folder).inputFiles()
    return stream_log(
        log.sparkSession, folder, entity, _get_batch_size(len(files), num_batches)
    )


def replay_pages(pages: DataFrame, folder: str, num_batches: int = 3) -> DataFrame:
    """Write stored pages to a new `folder` and stream them in about `num_batches` micro-batches."""
    write_landing_json(
        pages, folder, rows_per_file=_get_batch_size(pages.count(), num_batches)
    )
    files = scan_export_pages(pages.sparkSession, folder).inputFiles()
    return stream_pages(
        pages.sparkSession, folder, _get_batch_size(len(files), num_batches)
    )


def _get_batch_size(total: int, num_batches: int) -> int:
    return max(1, math.ceil(total / num_batches))
