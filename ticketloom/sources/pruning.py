"""Build range predicates from lookup values for Parquet predicate pushdown and data skipping."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 64


@dataclass(frozen=True)
class Ranges:
    """A small set of inclusive integer ranges that together cover a set of values.

    IDs and time buckets mostly increase with arrival order, so each file holds a narrow range of
    them. Filtering on literal bounds skips files, row groups and pages using min/max statistics.
    """

    bounds: list[tuple[int, int]]

    @classmethod
    def covering(
        cls, df: DataFrame, column: str, max_value: int | None = None
    ) -> "Ranges":
        """Compute at most `MAX_RANGES` ranges covering `column` in the materialized `df`.

        Values are bucketed on a log scale by their distance from the maximum, so a few old
        outliers do not widen the range of the many recent values. Pass `max_value`, if known,
        to avoid one of the two scans.
        """
        value = F.col(column)
        max_expr = (
            df.agg(F.max(value)).scalar() if max_value is None else F.lit(max_value)
        )
        distance = max_expr.cast("double") - value
        magnitude = F.floor(F.log2(distance + 1) * MAX_RANGES / 65).alias("magnitude")
        groups = (
            df.where(value.isNotNull()).select(value, magnitude).groupBy("magnitude")
        )
        group_bounds = groups.agg(F.min(value), F.max(value)).collect()
        return cls(sorted((low, high) for _, low, high in group_bounds))

    def hold(self, column: str) -> Column:
        """Return a predicate that is true when `column` falls within any of the ranges."""
        predicates = [
            f"({column} >= {low} AND {column} <= {high})" for low, high in self.bounds
        ]
        return F.expr(" OR ".join(predicates) or "false")
