"""Per-group transformations shared by several analyses: top-N ranking and gap filling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.sources.scratch import materialize


def top_n_per_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
    count_col: str,
) -> DataFrame:
    """Return the top `limit` rows per key, with a 1-based rank and the key's total row count.

    Both the limit and the count are applied map-side before their shuffles, so no task has to
    process all rows for a key.
    """
    keyed = materialize(df).withColumn("_key", F.struct(key))
    window = Window.partitionBy("_key").orderBy(*order_by)
    ranked = keyed.withColumn(rank_col, F.row_number().over(window))
    counts = keyed.groupBy("_key").agg(F.count("*").alias(count_col))
    return ranked.where(F.col(rank_col) <= limit).join(counts, "_key").drop("_key")


def fill_gaps(series: DataFrame, key: str, step_col: str, steps: Column) -> DataFrame:
    """Return one row per key and element of the `steps` array, filling missing values with nulls.

    `series` must have at most one row per key and step. Rows outside `steps` contribute only their
    key, so the list collected for a key is never longer than `steps`.
    """
    value_cols = [column for column in series.columns if column not in (key, step_col)]
    entry = F.when(
        F.array_contains(steps, F.col(step_col)),
        F.struct(step_col, F.struct(*value_cols)),
    )
    value_maps = series.groupBy(key).agg(
        F.map_from_entries(F.collect_list(entry)).alias("_known")
    )
    filled = F.transform(
        steps,
        lambda step: F.struct(
            step.alias(step_col), F.try_element_at("_known", step).alias("_values")
        ),
    )
    return value_maps.select(key, F.inline(filled)).select(key, step_col, "_values.*")
