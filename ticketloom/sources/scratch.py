"""Materialize intermediate tables in the cluster's shared checkpoint folder.

Writing a table truncates lineage, tolerates executor loss, and gives the optimizer accurate
sizes and column pruning. Each table gets a new folder that is deleted when the application ends.
"""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ticketloom.sources.files import HadoopFileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A reader may decode a whole row group at once, and one row can be a page of 1,000 tickets.
_ROW_GROUP_BYTES = 16 * 2**20


class Scratch:
    """A temporary folder for intermediate tables, deleted on exit from a `with` block."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        root = _get_checkpoint_root(spark)
        self._spark = spark
        self._folder = HadoopFileSystem(spark, root).new_temporary_folder(
            root, f"ticketloom-{purpose}"
        )

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the folder now. DataFrames materialized here can no longer be read."""
        self._folder.remove()

    def path(self, name: str) -> str:
        """Return the path of `name` inside the folder."""
        return f"{self._folder.location}/{name}"

    def keep(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize `rows` as Parquet and return a DataFrame backed by the written files."""
        table_path = self.path(uuid.uuid4().hex)
        writer = rows.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        writer.parquet(table_path, partitionBy=partition_by)
        return self._spark.read.schema(rows.schema).parquet(table_path)

    def keep_measured(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like `keep`, but also return the row count and `metrics` observed during the write."""
        observation = Observation()
        exprs = [
            metric.alias(name)
            for name, metric in ({"rows": F.count("*")} | metrics).items()
        ]
        return self.keep(rows.observe(observation, *exprs)), observation.get


class IterationCheckpointer:
    """Checkpoints a job's state after each iteration and deletes the previous checkpoint."""

    def __init__(self) -> None:
        self.totals: dict[str, Any] = {}
        self._current: Scratch | None = None

    def advance(self, rows: DataFrame, **metrics: Column) -> DataFrame:
        """Checkpoint and return the next state, which may depend on the current checkpoint.

        The row count and `metrics` are observed during the write and saved in `self.totals`.
        """
        previous, self._current = self._current, Scratch(rows.sparkSession, "loop")
        checkpointed_df, self.totals = self._current.keep_measured(rows, **metrics)
        if previous:
            previous.remove()
        return checkpointed_df

    def remove(self) -> None:
        """Delete the final checkpoint. Call this only once nothing reads from it."""
        if self._current:
            self._current.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to temporary storage for reuse without recomputation."""
    return Scratch(rows.sparkSession, "stage").keep(rows)


def _get_checkpoint_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )
