"""Helpers for configuring a Spark session and running concurrent actions in it."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def configure_session(spark: SparkSession) -> SparkSession:
    """Allow duplicate keys in JSON objects, keeping the last value.

    By default Spark rejects the whole document, so one duplicate key would lose a page of records.
    The library's readers call this, so the setting also applies to externally created sessions.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, the launcher's settings apply."""
    builder = SparkSession.builder.appName("ticketloom").config(
        map=dict(settings or {})
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def concurrently(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks do not leave executors idle."""
    with_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(with_session(action)) for action in actions]
        return [future.result() for future in futures]
