"""Shared helpers for near-duplicate detection: bucket tiling and connected component assignment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.operators.graph import connected_components
from ticketloom.operators.skew import skew_join
from ticketloom.sources.scratch import Scratch


def tile_buckets(
    entries: DataFrame, bucket_keys: Sequence[str], tile_rows: int, scratch: Scratch
) -> DataFrame:
    """Split each bucket's pairwise comparisons into tiles that can run in separate tasks.

    A bucket is hash-partitioned by `node` into parts of about `tile_rows` entries. A tile is a pair
    of parts `low <= high`, and each entry is replicated, with its own `part`, to all of its tiles.
    Each pair of entries in a bucket is compared exactly once; a small bucket is a single tile.
    """
    oversized_buckets = (
        entries.groupBy(*bucket_keys).count().where(F.col("count") > tile_rows)
    )
    required_parts = F.ceil(F.col("count") / tile_rows).cast("int").alias("parts")
    oversized_buckets = scratch.keep(
        oversized_buckets.select(*bucket_keys, required_parts)
    )
    num_parts = F.coalesce("parts", F.lit(1))
    return (
        skew_join(
            entries, oversized_buckets, bucket_keys, ["node"], shaped_like=entries
        )
        .withColumn("part", F.pmod(F.hash("node"), num_parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_parts - 1)))
        .withColumns(
            {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
        )
        .drop("parts", "other")
    )


def assign_duplicate_components(
    nodes: DataFrame, edges: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return nodes that have duplicates or edges, each with the minimum id in its component.

    `nodes` has one row per distinct value: its `node` number, its number of `copies` and their
    `first_id`. `edges` holds node pairs `(a, b)`. The result adds `component_id`.
    """
    members = connected_components(edges)
    roots = members.select(F.col("component").alias("node"), "component").distinct()
    duplicate_nodes = scratch.keep(
        nodes.join(members.union(roots), "node", "left")
        .where("copies > 1 OR component IS NOT NULL")
        .withColumn("component", F.coalesce("component", "node"))
    )
    component_ids = duplicate_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return skew_join(duplicate_nodes, component_ids, ["component"], ["node"]).drop(
        "component"
    )
