"""Skew-tolerant many-to-one joins and size-based broadcast hints."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.sources import files

MAX_BROADCAST_FILE_BYTES = 8 * 1024 * 1024
_MAX_PARTITION_COUNT = 2**31 - 1


def clear_output_partitioning(rows: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner, leaving rows and partitions unchanged.

    Coalescing to more partitions than currently exist moves no data.
    """
    return rows.coalesce(_MAX_PARTITION_COUNT)


def skew_join(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join facts to a dimension so that skewed join keys are split across tasks.

    Adaptive query execution (AQE) can split a skewed join, but by default skips this in two common cases:

    * The dimension was just aggregated or joined on the key, so it needs no shuffle of its own.
      Clearing its output partitioning forces one.
    * The next step would need an extra shuffle. ``session.RECOMMENDED_SETTINGS`` allow that shuffle.

    Spark can still broadcast the dimension, or eliminate the join if none of its columns is used.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return facts.join(clear_output_partitioning(dimension), join_keys, how)


def shuffle_join(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Run ``skew_join`` as a sort-merge join, for two tables that can both grow too large to broadcast.

    Spark estimates each side's size from its compressed input files, ignoring rows added by later explodes.
    """
    return skew_join(facts, dimension.hint("merge"), on, how)


def broadcast_if_small(
    dimension: DataFrame, bounded_by: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint if the dimension's input files are small; otherwise return it unchanged.

    ``bounded_by`` is a stored table to measure instead, for a dimension that also reads larger tables but
    has no more rows than ``bounded_by`` has entries.
    """
    return (
        F.broadcast(dimension)
        if _is_small(dimension if bounded_by is None else bounded_by)
        else dimension
    )


def shuffle_unless_small(dimension: DataFrame) -> DataFrame:
    """Add a sort-merge hint to prevent a broadcast unless the dimension's input files are small.

    Spark scales a table's compressed size by the fraction of columns selected, so it can estimate millions of
    rows of a wide table at only a few megabytes.
    """
    return dimension if _is_small(dimension) else dimension.hint("merge")


def _is_small(table: DataFrame) -> bool:
    paths = table.inputFiles()
    sizes = (files.size_bytes(table.sparkSession, unquote(path)) for path in paths)
    return bool(paths) and all(
        total_bytes <= MAX_BROADCAST_FILE_BYTES for total_bytes in accumulate(sizes)
    )
