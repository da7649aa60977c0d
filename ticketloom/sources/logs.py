"""Readers for the helpdesk tables: three change logs, raw export pages and contact lists."""

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketloom.functions.clock import instant
from ticketloom.session import configure_session
from ticketloom.sources.schemas import (
    CONTACT_LIST_SCHEMA,
    DEFAULT_SCHEMA,
    PAGE_SCHEMA,
    ExportSchema,
)

LOG_TABLES = {
    "tickets": "ticket_versions",
    "metric_sets": "metric_set_versions",
    "users": "user_versions",
}


class Logs(NamedTuple):
    """The three change logs, each with many versions per key and their arrival order in `seq`."""

    tickets: DataFrame
    metric_sets: DataFrame
    users: DataFrame

    @classmethod
    def build(cls, log_factory: Callable[[str], DataFrame]) -> "Logs":
        """Build the logs by calling `log_factory` with each entity name."""
        return cls(*(log_factory(entity) for entity in cls._fields))

    def of(self, entity: str) -> DataFrame:
        """Return the change log for 'tickets', 'metric_sets' or 'users'."""
        return getattr(self, entity)

    def fetched_by(self, as_of: datetime) -> "Logs":
        """Filter the logs to records fetched at or before `as_of`."""
        return Logs(*(log.where(F.col("fetched_at") <= instant(as_of)) for log in self))


def read_log(
    spark: SparkSession, folder: str, entity: str, schema: ExportSchema = DEFAULT_SCHEMA
) -> DataFrame:
    """Read one entity's change log from `folder`."""
    return _read_table(spark, folder, LOG_TABLES[entity], schema.log(entity))


def read_logs(
    spark: SparkSession, folder: str, schema: ExportSchema = DEFAULT_SCHEMA
) -> Logs:
    """Read all three change logs from `folder`."""
    return Logs.build(lambda entity: read_log(spark, folder, entity, schema))


def read_export_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored export endpoint responses, one row per request."""
    return _read_table(spark, folder, "export_pages", PAGE_SCHEMA)


def read_contact_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored email audiences, one row per audience."""
    return _read_table(spark, folder, "contact_lists", CONTACT_LIST_SCHEMA)


def _read_table(
    spark: SparkSession, folder: str, table: str, schema: StructType
) -> DataFrame:
    return (
        configure_session(spark)
        .read.schema(schema)
        .parquet(f"{folder}/{table}.parquet")
    )
