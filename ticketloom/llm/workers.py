"""Run this package's Python code in Spark tasks, in Arrow batches of a few megabytes."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import ticketloom
from ticketloom.sources.files import HadoopFileSystem
from ticketloom.sources.scratch import Scratch

Batches = Iterator[pa.RecordBatch]

# A task's working memory is a multiple of its batch size, which Spark defaults to 64 MB.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 2**20

_COMBINE_BUFFER_ROWS = 1_000_000

_contexts_with_library: weakref.WeakSet = weakref.WeakSet()
_library_upload_lock = threading.Lock()


def with_arrow_columns(
    df: DataFrame,
    batch_fn: Callable[..., Mapping[str, Any]],
    schema: str,
    *inputs: Column,
) -> DataFrame:
    """Add the columns of `schema`, replacing any existing columns with the same names.

    `batch_fn` receives one Arrow array per input and returns the new columns by name. The other
    columns never leave the JVM, so they can have any name and type.
    """
    _prepare_session(df.sparkSession)
    struct_type = StructType.fromDDL(schema)

    def as_struct(*arrays: pa.Array) -> pa.Array:
        columns = batch_fn(*arrays)
        return pa.StructArray.from_arrays(
            [columns[name] for name in struct_type.names], struct_type.names
        )

    result = F.arrow_udf(as_struct, struct_type)(*inputs)
    return df.withColumns({name: result[name] for name in struct_type.names})


def map_batches(
    df: DataFrame, partition_fn: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Map the Arrow batches of each partition to any number of rows matching `schema`."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(partition_fn, schema)


def preaggregate_counts(counts: Iterable[pa.Table], keys: Sequence[str]) -> Batches:
    """Compute partial sums of column `n` per key within a task, using a bounded buffer.

    A key can be emitted more than once, so a final aggregation is required after the shuffle.
    """

    def sum_by_key(tables: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by(keys, use_threads=False)
            .aggregate([("n", "sum")])
        )
        return sums.select([*keys, "n_sum"]).rename_columns([*keys, "n"])

    buffer: list[pa.Table] = []
    for table in counts:
        buffer.append(table)
        if sum(map(len, buffer)) > _COMBINE_BUFFER_ROWS:
            buffer = [sum_by_key(buffer)]
            if len(buffer[0]) > _COMBINE_BUFFER_ROWS * 0.7:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from sum_by_key(buffer).to_batches()


def _prepare_session(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, and ship the library to the executors."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, _BATCH_BYTES)
    package_dir = Path(ticketloom.__file__).parent
    with _library_upload_lock:
        # If the library was imported from an archive, it was already shipped with `--py-files`.
        if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        zip_path = Scratch(spark, "code").path("ticketloom-workers.zip")
        HadoopFileSystem(spark, zip_path).create(zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _contexts_with_library.add(spark.sparkContext)
