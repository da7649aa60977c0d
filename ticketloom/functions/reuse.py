"""Cache column expressions to avoid rebuilding them for every query and batch."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import ParamSpec, TypeVar

from pyspark import SparkContext

P = ParamSpec("P")
T = TypeVar("T")


def built_once(build: Callable[P, T]) -> Callable[P, T]:
    """Memoize the columns that `build` returns, keyed by its arguments and the SparkContext.

    Every node of an expression costs several calls into the JVM, which add up to a second for
    the scorecard. Columns are immutable and hold no data, so they are safe to share.
    """

    @lru_cache(maxsize=64)
    def cached_build(_spark_context: SparkContext, *args, **kwargs) -> T:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> T:
        return cached_build(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper
