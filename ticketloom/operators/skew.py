"""Hot key detection and salted joins for skewed data.

The bot, the unassigned tickets, a monitoring account or a mail loop can each make up a third of a
table. Such keys are detected by sampling and then salted across many tasks. Sampling affects only
partitioning: the result is the same and complete whichever keys it detects or misses.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.sources.scratch import Scratch, materialize

# Approximate row count at which a key is considered hot.
HOT_KEY_ROWS_SETTING = "spark.ticketloom.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

_SAMPLES_PER_HOT_KEY = 20
_SAMPLES_PER_SALT_BUCKET = 5
_SEED = 1

# Each key takes two numbers. Larger tables use a shuffle join, whose skew AQE handles at runtime.
_MOST_BROADCAST_KEYS = 1_000_000

SALT_COLUMN = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """The keys with too many rows for one task, and the number of salt buckets for each.

    Attributes:
        key_hash: The hash of a row's key.
        table: One row per hot key, with its `_key_hash` and bucket count, `_pieces`.
        total_pieces: The total number of buckets across all hot keys.
    """

    key_hash: Column
    table: DataFrame
    total_pieces: int

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into those with non-skewed keys and those with hot keys."""
        return self._join(rows, "left_anti"), self._join(rows, "left_semi")

    def deal(self, rows: DataFrame, salt_by: Sequence[str]) -> DataFrame:
        """Add `SALT_COLUMN`, hashing each hot key's rows into its buckets; other rows get 0."""
        return self._salted(rows, F.pmod(F.hash(*salt_by), self._pieces()))

    def repeat(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row once per salt value that `deal` can assign to its key."""
        return self._salted(lookup, F.explode(F.sequence(F.lit(0), self._pieces() - 1)))

    def _salted(self, rows: DataFrame, salt: Column) -> DataFrame:
        return (
            self._join(rows, "left")
            .withColumn(SALT_COLUMN, salt)
            .drop("_key_hash", "_pieces")
        )

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(self.table, self.key_hash == F.col("_key_hash"), how)

    @staticmethod
    def _pieces() -> Column:
        return F.coalesce("_pieces", F.lit(1))


def fits_broadcast_threshold(rows: DataFrame) -> bool:
    """Return whether every source of `rows` is known to be within Spark's broadcast threshold.

    Used only to skip sampling or materialization for small inputs, never to choose an algorithm.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return all(
        leaves.apply(i).stats().sizeInBytes() <= threshold for i in range(leaves.size())
    )


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize `rows` for cheap reuse, unless it is small or already materialized."""
    is_materialized = (
        rows._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation"
    )
    return (
        rows if is_materialized or fits_broadcast_threshold(rows) else materialize(rows)
    )


def find_hot_keys(rows: DataFrame, key: Sequence[str]) -> HotKeys | None:
    """Detect hot keys by sampling only the key columns of `rows`. Small inputs are skipped.

    The sampling fraction is independent of input size and keys are counted on the executors, so
    the same row threshold applies to a table of any size.
    """
    if fits_broadcast_threshold(rows):
        return None
    spark = rows.sparkSession
    threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    min_samples = min(_SAMPLES_PER_HOT_KEY, threshold)
    # The cast gives the same hash on a join's other side, even if its key is a narrower type.
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(rows.schema[name].dataType) for name in key)
    )
    sampled = rows.select(key_hash.alias("_key_hash")).sample(
        min_samples / threshold, _SEED
    )
    hot_counts = (
        sampled.groupBy("_key_hash").count().where(F.col("count") >= min_samples)
    )
    num_buckets = (
        F.ceil(F.col("count") / _SAMPLES_PER_SALT_BUCKET).cast("int").alias("_pieces")
    )

    scratch = Scratch(spark, "hot-keys")
    table, metrics = scratch.keep_measured(
        hot_counts.select("_key_hash", num_buckets), pieces=F.sum("_pieces")
    )
    if not metrics["rows"]:
        scratch.remove()
        return None
    if metrics["rows"] <= _MOST_BROADCAST_KEYS:
        table = F.broadcast(table)
    return HotKeys(key_hash, table, metrics["pieces"])


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    salt_by: Sequence[str],
    how: str = "left",
    shaped_like: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a `lookup` table with one row per key, salting any skewed join keys.

    A small lookup table is left for Spark to broadcast. A larger one needs a shuffle join, and the
    rows of each hot key are salted by their `salt_by` columns, which must vary within a key.
    `shaped_like` is a cheaper DataFrame with a similar key distribution, to sample instead.
    `how` is 'left', 'inner', 'left_semi' or 'left_anti'.
    """
    if fits_broadcast_threshold(lookup):
        return rows.join(lookup, list(key), how)
    if shaped_like is None:
        rows = shaped_like = materialize_if_large(rows)
    hot_keys = find_hot_keys(shaped_like, key)
    if hot_keys is None:
        return rows.join(lookup, list(key), how)
    return (
        hot_keys.deal(rows, salt_by)
        .join(hot_keys.repeat(lookup), [*key, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def with_group_aggregates(
    rows: DataFrame, key: Sequence[str], salt_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add aggregates over all rows with the same `key`, treating null as its own group.

    A window would shuffle each group into one task; this uses partial aggregation and joins back.
    """
    keyed = materialize(rows).withColumn("_group", F.struct(*key))
    aggregated = keyed.groupBy("_group").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return skew_join(keyed, aggregated, ["_group"], salt_by, shaped_like=keyed).drop(
        "_group"
    )
