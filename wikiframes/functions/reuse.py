"""Memoization of large column expressions."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder by its hashable arguments, since each expression node costs a JVM call.

    A column is bound to the JVM that built it, so cached results are not shared between Spark contexts.
    """
    cached_build = lru_cache(lambda _context, *args: build(*args))
    return wraps(build)(
        lambda *args: cached_build(SparkContext._active_spark_context, *args)
    )
