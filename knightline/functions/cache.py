"""Reuse of built column expressions within one Spark application."""

from __future__ import annotations

import functools

from pyspark import SparkContext


def per_application(build):
    """Memoise an expression builder per running Spark application.

    Building the parse expressions takes hundreds of calls into the JVM; the
    resulting columns are immutable and may be used by any number of
    DataFrames, so they are built once per application and argument tuple.
    """
    cache: dict = {}

    @functools.wraps(build)
    def cached(*args):
        sc = SparkContext._active_spark_context
        key = (sc.applicationId if sc is not None else None, args)
        if key not in cache:
            cache[key] = build(*args)
        return cache[key]

    return cached
