"""Streaming activity jobs: hourly update counts and solved tickets joined to their metrics."""

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.clock import hour_start, time_bucket_index
from ticketloom.functions.ticket_fields import business_minutes, minutes_to_hours
from ticketloom.operators.versions import append_batches
from ticketloom.sources.keyed_table import KeyedTable
from ticketloom.sources.store import Draft, Store
from ticketloom.streaming.job import StreamJob

HOURLY_TABLE = "hourly_activity"

# Every solve has a placeholder row with null metrics, permanently superseded after the first match.
_SOLVES = KeyedTable("solves", ("ticket_seq", "metric_seq"), precedence=("superseded",))


def hourly_activity(tickets: DataFrame, root: str) -> StreamJob:
    """Count distinct updates per hour and status, ignoring redelivered records."""
    valid_df = tickets.where(F.col("updated_at").isNotNull())
    new_updates = deduplicate_within_batches(
        valid_df.select("id", "updated_at", "status")
    ).dropDuplicates()

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        counts = batch_df.select(
            hour_start(F.col("updated_at")).alias("hour_start"),
            "status",
            F.lit(1).alias("updates"),
            F.col("updated_at").alias("first_at"),
            F.col("updated_at").alias("last_at"),
        )
        if HOURLY_TABLE in draft:
            counts = counts.unionByName(draft.read(HOURLY_TABLE))
        hourly_counts = counts.groupBy("hour_start", "status").agg(
            F.sum("updates").alias("updates"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
        draft.replace(HOURLY_TABLE, hourly_counts)

    return StreamJob(
        new_updates, root, process_batch, lambda store: store.read(HOURLY_TABLE)
    )


def solves_with_metrics(
    tickets: DataFrame,
    metric_sets: DataFrame,
    root: str,
    max_lag: timedelta = timedelta(minutes=5),
) -> StreamJob:
    """Join each solved-ticket record to the metric records updated up to `max_lag` after it.

    An unmatched solve has a row with null metrics until a match arrives. The join key includes a
    time bucket, so a ticket with many records is compared only where a match is possible.
    """
    solves = tickets.where(
        (F.col("status") == "solved") & F.col("updated_at").isNotNull()
    ).select(
        F.col("seq").alias("ticket_seq"), F.col("id").alias("ticket_id"), "updated_at"
    )
    bucket = time_bucket_index(F.col("updated_at"), max_lag)
    metrics = metric_sets.where(F.col("updated_at").isNotNull()).select(
        F.col("seq").alias("metric_seq"),
        "ticket_id",
        bucket.alias("slot"),
        F.col("updated_at").alias("measured_at"),
        "replies",
        minutes_to_hours(business_minutes(F.col("reply_time_in_minutes"))).alias(
            "reply_hours"
        ),
    )
    # Deduplicate only the solves (the smaller side) to prevent many-to-many fan-out. Duplicate
    # metric records still produce duplicate join rows, which `_SOLVES` deduplicates by key.
    joined_df = (
        deduplicate_within_batches(solves)
        .dropDuplicates(["ticket_seq"])
        .withColumn("slot", F.explode(F.array(bucket, bucket + 1)))
        .join(deduplicate_within_batches(metrics), ["ticket_id", "slot"])
        .where(
            F.col("measured_at").between(
                F.col("updated_at"), F.col("updated_at") + max_lag
            )
        )
        .select(
            "ticket_seq",
            "metric_seq",
            "ticket_id",
            "updated_at",
            "replies",
            "reply_hours",
        )
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        # Each match emits two rows: the joined row and its solve's placeholder, marked superseded.
        is_matched = F.col("metric_seq").isNotNull()
        superseded_flags = F.when(is_matched, F.lit([False, True])).otherwise(
            F.lit([False])
        )
        metric_columns = ("metric_seq", "replies", "reply_hours")
        exploded_df = batch_df.withColumn(
            "superseded", F.explode(superseded_flags)
        ).withColumns(
            {name: F.when(~F.col("superseded"), F.col(name)) for name in metric_columns}
        )
        merged_df = exploded_df.groupBy(*batch_df.columns).agg(
            F.bool_or("superseded").alias("superseded")
        )
        _SOLVES.upsert(draft, merged_df)

    def read_result(store: Store) -> DataFrame:
        return _SOLVES.read(store).where("NOT superseded").drop("superseded")

    return StreamJob(
        append_batches(joined_df, solves), root, process_batch, read_result, "append"
    )


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle.

    On a stream, `dropDuplicates` shuffles every duplicate. Deduplicating locally first prevents a
    heavily duplicated record from skewing a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)
