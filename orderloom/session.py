"""Spark session setup and the settings that the jobs are tuned for."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # A warehouse build compiles several hundred generated classes; the default cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Whole-stage codegen over the full orders table emits a method too large to JIT-compile, so the JVM interprets it.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.maxFields": "64"}

_wide_row_lock = Lock()
_wide_row_ref_counts: Counter[SparkSession] = Counter()
_wide_row_exit_stacks: dict[SparkSession, ExitStack] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``.

    Results do not depend on these settings, so the jobs also run in an externally created session.
    """
    builder = SparkSession.builder.appName("orderloom")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_defaults_if_unset(
    spark: SparkSession, settings: Mapping[str, str]
) -> Mapping[str, str]:
    """Return a group of related settings, or an empty mapping if the session already sets any of them."""
    return (
        settings if all(spark.conf.get(key, None) is None for key in settings) else {}
    )


@contextmanager
def wide_rows(spark: SparkSession) -> Iterator[None]:
    """Apply ``WIDE_ROW_SETTINGS``, unless already configured, until the last overlapping context exits."""
    with _wide_row_lock:
        if not _wide_row_ref_counts[spark]:
            _wide_row_exit_stacks[spark] = ExitStack()
            _wide_row_exit_stacks[spark].enter_context(
                session_settings(spark, get_defaults_if_unset(spark, WIDE_ROW_SETTINGS))
            )
        _wide_row_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _wide_row_lock:
            _wide_row_ref_counts[spark] -= 1
            if not _wide_row_ref_counts[spark]:
                del _wide_row_ref_counts[spark]
                _wide_row_exit_stacks.pop(spark).close()
