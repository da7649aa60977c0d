"""Write a stream to a store with exactly-once micro-batch commits."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ticketloom.sources.store import Draft, Store

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# State is never evicted, so it must be kept on disk. Explicit session settings take precedence.
_STATE_DEFAULTS = {
    _PROVIDER: _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Serialize query startup so that streams sharing a session never see a partially applied config.
_STREAM_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that maintains its tables and checkpoint under `root`.

    Each batch's table changes and batch ID are committed atomically. If the job stops after that
    commit but before Spark's own, the batch is replayed and detected as a duplicate by its ID.

    Attributes:
        changes: The streaming DataFrame; each batch holds new or changed rows.
        root: The store's root path.
        apply: Merges one batch into a draft of the store.
        read: Reads the job's result from the store.
        output_mode: Spark's output mode for `changes`.
    """

    changes: DataFrame
    root: str
    apply: Callable[[Draft, DataFrame], object]
    read: Callable[[Store], DataFrame]
    output_mode: str = "update"

    def start(self, **trigger) -> StreamingQuery:
        """Start, or resume from the checkpoint, with a trigger like `processingTime="1 hour"`."""
        writer = (
            self.changes.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/_checkpoint")
            .foreachBatch(self._commit_batch)
        )
        with _STREAM_START_LOCK, _apply_state_defaults(self.changes.sparkSession):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> "StreamJob":
        """Process all data that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()
        return self

    def result(self) -> DataFrame:
        """Return the result as of the last committed batch. Requires at least one commit."""
        return self.read(Store(self.changes.sparkSession, self.root))

    def _commit_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        store = Store(self.changes.sparkSession, self.root)
        last_committed_id = store.notes.get("batch", -1)
        if batch_id < last_committed_id:
            raise RuntimeError(
                f"the checkpoint in {self.root} is older than the tables beside it"
            )
        if batch_id == last_committed_id:
            # Force evaluation: Spark saves a batch's state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.commit() as draft:
            self.apply(draft, batch_df)
            draft.notes["batch"] = batch_id


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which a query copies at startup."""
    defaults = dict(_STATE_DEFAULTS)
    if spark.conf.get(_PROVIDER, _ROCKSDB) == _ROCKSDB:
        # Version 3 requires RocksDB and uses one join state store per partition instead of four.
        defaults["spark.sql.streaming.join.stateFormatVersion"] = "3"
    if spark.sparkContext.master.startswith("local"):
        # Each partition has its own state store, so the default of 200 is wasteful in local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
