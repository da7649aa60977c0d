"""Deduplicate change logs to their current state."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.config import FREE_TEXT_COLUMNS
from ticketloom.functions.clock import EPOCH, instant
from ticketloom.functions.ticket_fields import is_deleted

# The latest version has the greatest `updated_at`, with null ranking highest.
# Ties are broken in favour of the later arrival.
VERSION_ORDER = ("updated_at", "seq")


def version_rank() -> Column:
    """Return a sort key that ranks the latest version highest, for aggregates such as `max_by`."""
    return F.struct(F.col("updated_at").isNull().alias("undated"), *VERSION_ORDER)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, with all its columns.

    Spark applies the limit on both sides of the shuffle, so every input partition emits only one
    row per key, and a hot key costs no more than any other.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (
        rows.withColumn("_position", row_number)
        .where("_position = 1")
        .drop("_position")
    )


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str] = VERSION_ORDER
) -> DataFrame:
    """Return the row with the greatest `order` values for each key, with null ranking highest."""
    return first_per_key(rows, key, [F.desc_nulls_first(column) for column in order])


def latest_tickets(versions: DataFrame) -> DataFrame:
    """Return the latest version of each ticket, including deleted tickets."""
    return latest_per_key(versions, ["id"])


def latest_users(versions: DataFrame) -> DataFrame:
    """Return the latest version of each user."""
    return latest_per_key(versions, ["id"])


def latest_metric_sets(versions: DataFrame) -> DataFrame:
    """Return the latest metric set for each ticket, regardless of the metric set's own id."""
    return latest_per_key(versions, ["ticket_id"])


def first_versions(versions: DataFrame) -> DataFrame:
    """Return the earliest version of each ticket, ignoring versions with a null `updated_at`."""
    return first_per_key(
        versions.where(F.col("updated_at").isNotNull()), ["id"], VERSION_ORDER
    )


def updated_since(tickets: DataFrame, start_time: int = 0) -> DataFrame:
    """Keep versions whose `updated_at` is null or at or after `start_time` (epoch seconds)."""
    cutoff = instant(EPOCH + timedelta(seconds=start_time))
    return tickets.where(F.col("updated_at").isNull() | (F.col("updated_at") >= cutoff))


def exclude_deleted(tickets: DataFrame) -> DataFrame:
    """Drop deleted tickets. Deduplicate a log first, or their older versions will look current."""
    return tickets.where(~is_deleted(F.col("status")))


def drop_free_text(records: DataFrame) -> DataFrame:
    """Drop the customer-written free-text columns."""
    return records.drop(*FREE_TEXT_COLUMNS)


def append_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )
