"""Each ticket's versions in chronological order."""

from functools import reduce
from operator import or_
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.operators.ordered import (
    ScanExpression,
    OrderedRows,
    next_row,
    previous_row,
)
from ticketloom.operators.versions import latest_per_key


class Timeline(OrderedRows):
    """Ticket versions, one per ticket and non-null timestamp, ordered for window functions.

    All transformations on a timeline share one shuffle by ticket. A ticket with too many versions
    for one task, for example due to a mail loop, is range-partitioned by time instead.
    """

    @classmethod
    def of(cls, ticket_log: DataFrame, *columns: str) -> Self:
        """Build `(ticket_id, updated_at, *columns)` rows, keeping the last arrival per timestamp."""
        timestamped = ticket_log.where(F.col("updated_at").isNotNull()).select(
            F.col("id").alias("ticket_id"), "updated_at", "seq", *columns
        )
        return cls.by(timestamped, ["ticket_id"], ["updated_at"]).transform(
            lambda rows: latest_per_key(
                rows, ["ticket_id", "updated_at"], ["seq"]
            ).drop("seq")
        )

    def changes(self, *columns: str, **exprs: ScanExpression) -> Self:
        """Keep the first of each run of versions with equal `columns`, using null-safe equality.

        `exprs` are evaluated in the same scan, before the unchanged versions are dropped.
        """
        previous = F.col("_before")
        change_flags = [
            ~previous[column].eqNullSafe(F.col(column)) for column in columns
        ]
        starts_run = reduce(or_, change_flags, previous.isNull())
        with_previous = self.look(_before=previous_row(*columns), **exprs)
        return with_previous.transform(
            lambda rows: rows.where(starts_run).drop("_before")
        )

    def with_next(self, *columns: str) -> DataFrame:
        """Add `next`, a struct of the following version's `updated_at` and `columns`."""
        return self.look(next=next_row("updated_at", *columns)).rows
