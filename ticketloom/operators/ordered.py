"""Skew-tolerant window functions that avoid shuffling a hot key into a single task.

A standard window processes all rows of a key in one task. Here hot keys are range-partitioned into
consecutive chunks, the window runs within each chunk, and a one-row summary per chunk propagates
lag/lead values and running totals across chunk boundaries. All other keys use a standard window,
with the number of tasks scaled to the row count.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ticketloom.operators.skew import (
    find_hot_keys,
    fits_broadcast_threshold,
    materialize_if_large,
)
from ticketloom.session import get_shuffle_partitions
from ticketloom.sources.scratch import materialize

# Approximate number of rows sorted per task.
ROWS_PER_TASK_SETTING = "spark.ticketloom.sortedRowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class _WindowFrames:
    """Window specs for a given partitioning and ordering."""

    partition: Sequence[str]
    order: Sequence[str]

    @property
    def ascending(self) -> WindowSpec:
        return Window.partitionBy(*self.partition).orderBy(*self.order)

    @property
    def earlier(self) -> WindowSpec:
        return self.ascending.rowsBetween(Window.unboundedPreceding, -1)

    @property
    def later(self) -> WindowSpec:
        """Sort descending, since Spark recomputes an unbounded following frame for every row."""
        descending = Window.partitionBy(*self.partition).orderBy(
            *map(F.desc, self.order)
        )
        return descending.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class ScanExpression:
    """A window expression over the rows preceding or following the current row.

    Attributes:
        value: The input expression, evaluated for each row.
        over: The window function, applied to row values or to chunk summaries.
        summary: The aggregate that summarizes a chunk from its rows' values and sort keys.
        merge: Combines the result within the chunk with the result from the other chunks.
    """

    value: Column
    over: Callable[[Column, _WindowFrames], Column]
    summary: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column] = F.coalesce


def previous_row(*columns: str) -> ScanExpression:
    """Return a struct of the previous row's `columns`, or null for the first row."""
    return ScanExpression(
        F.struct(*columns), lambda v, frames: F.lag(v).over(frames.ascending), F.max_by
    )


def next_row(*columns: str) -> ScanExpression:
    """Return a struct of the next row's `columns`, or null for the last row."""
    return ScanExpression(
        F.struct(*columns), lambda v, frames: F.lead(v).over(frames.ascending), F.min_by
    )


def last_non_null_before(value: Column) -> ScanExpression:
    """Return the last non-null `value` in the preceding rows."""
    return ScanExpression(
        value,
        lambda v, frames: F.last(v, ignorenulls=True).over(frames.earlier),
        lambda v, sort_key: F.max_by(v, F.when(v.isNotNull(), sort_key)),
    )


def min_after(value: Column) -> ScanExpression:
    """Return the minimum non-null `value` in the following rows."""
    return ScanExpression(
        value,
        lambda v, frames: F.min(v).over(frames.later),
        lambda v, _: F.min(v),
        F.least,
    )


def sum_before(value: Column) -> ScanExpression:
    """Sum `value` over the preceding rows, defaulting to 0."""
    return _running_sum(value, lambda frames: frames.earlier)


def sum_after(value: Column) -> ScanExpression:
    """Sum `value` over the following rows, defaulting to 0."""
    return _running_sum(value, lambda frames: frames.later)


def _running_sum(
    value: Column, get_window: Callable[[_WindowFrames], WindowSpec]
) -> ScanExpression:
    return ScanExpression(
        value,
        lambda v, frames: F.coalesce(F.sum(v).over(get_window(frames)), F.lit(0)),
        lambda v, _: F.sum(v),
        lambda local_sum, offset: local_sum + F.coalesce(offset, F.lit(0)),
    )


@dataclass(frozen=True)
class OrderedRows:
    """Rows ordered within each key (ascending, nulls first), with hot keys processed separately.

    Rows with equal sort keys stay in one chunk, so the ordering should be unique within a key.

    Attributes:
        key: The columns to partition by.
        order: The columns to sort by within a key.
        usual: The rows of non-skewed keys. All transformations share one shuffle of these rows.
        hot: The rows of hot keys, if there are any.
        ranges: The number of range partitions for the hot rows.
    """

    key: Sequence[str]
    order: Sequence[str]
    usual: DataFrame
    hot: DataFrame | None = None
    ranges: int = 1

    @classmethod
    def by(cls, rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> Self:
        """Split off hot keys. `rows` is read repeatedly; use `materialize_if_large` if costly."""
        hot_keys = find_hot_keys(rows, key)
        num_tasks = _estimate_sort_tasks(rows)
        repartition_args = [num_tasks, *key] if num_tasks > 1 else key
        if hot_keys is None:
            return cls(key, order, rows.repartition(*repartition_args))
        regular_rows, hot_rows = hot_keys.split(rows)
        num_ranges = min(
            hot_keys.total_pieces,
            max(num_tasks, get_shuffle_partitions(rows.sparkSession)),
        )
        return cls(
            key,
            order,
            regular_rows.repartition(*repartition_args),
            hot_rows,
            num_ranges,
        )

    @property
    def rows(self) -> DataFrame:
        """The union of the non-skewed and hot rows."""
        return self.usual if self.hot is None else self.usual.unionByName(self.hot)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply `func`, which must process keys independently and keep the key and order columns."""
        hot_rows = None if self.hot is None else func(self.hot)
        return replace(self, usual=func(self.usual), hot=hot_rows)

    def where(self, condition: Column) -> Self:
        """Filter by `condition`, so that subsequent windows see only the matching rows."""
        return self.transform(lambda rows: rows.where(condition))

    def with_column(self, name: str, value: Column) -> Self:
        """Add a column from a row-level expression."""
        return self.transform(lambda rows: rows.withColumn(name, value))

    def look(self, **exprs: ScanExpression) -> Self:
        """Add one column per scan expression, named after its keyword."""
        frames = _WindowFrames(self.key, self.order)
        columns = {name: expr.over(expr.value, frames) for name, expr in exprs.items()}
        regular_rows = self.usual.withColumns(columns)
        hot_rows = self.hot
        if hot_rows is not None:
            hot_rows = scan_in_ranges(
                hot_rows, self.key, self.order, self.ranges, **exprs
            )
        return replace(self, usual=regular_rows, hot=hot_rows)


def _estimate_sort_tasks(rows: DataFrame) -> int:
    """Estimate the tasks needed to sort `rows` in bounded memory: 1, or a multiple of the cores.

    Spark never creates more tasks than the session has shuffle partitions, and it sizes them by
    compressed bytes, although narrow rows take many times that in memory.
    """
    spark = rows.sparkSession
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    min_tasks = 1 if fits_broadcast_threshold(rows) else rows.count() / rows_per_task
    cores = spark.sparkContext.defaultParallelism
    return cores * math.ceil(min_tasks / cores) if min_tasks > 1 else 1


def scan(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **exprs: ScanExpression
) -> DataFrame:
    """Add one column to `rows` per scan expression."""
    return OrderedRows.by(materialize_if_large(rows), key, order).look(**exprs).rows


def scan_in_ranges(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    num_ranges: int,
    **exprs: ScanExpression,
) -> DataFrame:
    """Like `scan`, but for known hot keys: split all rows into `num_ranges` range partitions."""
    chunk_id = F.struct(
        F.struct(*key).alias("key"), F.spark_partition_id().alias("number")
    )
    # Spark resamples the range boundaries on each execution, so materialize to keep them stable.
    chunked = materialize(
        rows.repartitionByRange(num_ranges, *key, *order).withColumn("_piece", chunk_id)
    )
    sort_key = F.struct(*order)
    summaries = chunked.groupBy("_piece").agg(
        *(
            expr.summary(expr.value, sort_key).alias(name)
            for name, expr in exprs.items()
        )
    )
    across_chunks = _WindowFrames(["_piece.key"], ["_piece.number"])
    carryover_columns = [
        expr.over(F.col(name), across_chunks).alias(name)
        for name, expr in exprs.items()
    ]
    carryover = summaries.select(
        "_piece", F.struct(*carryover_columns).alias("_beyond")
    )

    within_chunk = _WindowFrames(["_piece"], order)
    columns = {
        name: expr.merge(expr.over(expr.value, within_chunk), F.col("_beyond")[name])
        for name, expr in exprs.items()
    }
    if num_ranges > get_shuffle_partitions(rows.sparkSession):
        chunked = chunked.repartition(num_ranges, "_piece")
    return (
        chunked.join(carryover, "_piece", "left")
        .withColumns(columns)
        .drop("_piece", "_beyond")
    )


def join_value_as_of(
    rows: DataFrame, key: str, time_column: str, log: DataFrame, column: str, alias: str
) -> DataFrame:
    """As-of join `column` from `log` at each row's `time_column`, adding it as `alias`.

    Matches the version with `id = key` and the latest non-null `updated_at` at or before that
    time, breaking ties by highest `seq`. Uses a union and a sort to avoid a many-to-many join.
    """
    versions = log.where(
        F.col("updated_at").isNotNull() & F.col("id").isNotNull()
    ).select(
        "id", F.col("updated_at").alias("at"), "seq", F.struct(column).alias("version")
    )
    lookups = materialize_if_large(rows).select(
        F.col(key).alias("id"),
        F.col(time_column).alias("at"),
        F.struct("*").alias("row"),
    )
    # An arbitrary final tiebreaker lets even exact duplicates be split across range partitions.
    events = versions.unionByName(lookups, allowMissingColumns=True).withColumns(
        {"asks": F.col("version").isNull(), "copy": F.monotonically_increasing_id()}
    )
    ordered = OrderedRows.by(events, ["id"], ["at", "asks", "seq", "copy"])
    forward_filled = ordered.look(current=last_non_null_before(F.col("version"))).rows
    return forward_filled.where("asks").select(
        "row.*", F.col("current")[column].alias(alias)
    )
