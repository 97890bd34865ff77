"""Order-dependent operations that avoid a window over an entire group.

A window processes each group in one task, which causes stragglers when data is skewed toward one member or code.
These operators split each group into ordered segments, process the segments in parallel, and run the
group-wide window over only one summary row per segment.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.functions import ColumnOrName, is_true, alias_columns, named_struct
from orderloom.functions.dates import elapsed
from orderloom.functions.money import coalesce_zero
from orderloom.operators.joins import skew_join
from orderloom.sources.scratch import materialize


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _with_range_segment(rows: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Range-partition the rows into ordered, roughly equal segments and add the partition ID as ``_segment``.

    Range boundaries are sampled, so the result is materialized to keep them consistent for downstream steps.
    """
    return materialize(
        rows.repartitionByRange(*order_by).withColumn(
            "_segment", F.spark_partition_id()
        ),
        "segments",
    )


def exclusive_prefix_totals(
    rows: DataFrame,
    keys: Sequence[str],
    position_col: str,
    agg_func: Callable[[ColumnOrName], Column],
    value: Column,
    output_col: str,
    segment_bits: int = 12,
) -> DataFrame:
    """For each distinct key and integer position, aggregate the values at all lower positions.

    ``agg_func`` must be able to merge its own partial results, like ``sum`` or ``max``. The result has the
    keys, ``position_col`` and ``output_col``, which is null at a key's first position.
    A segment spans ``2 ** segment_bits`` positions. Rows with a null key or position are ignored.
    """
    position_totals = (
        rows.dropna(subset=[*keys, position_col])
        .groupBy(*keys, position_col)
        .agg(agg_func(value).alias("_value"))
        .withColumn("_segment", F.shiftright(position_col, segment_bits))
    )
    segment_keys = [*keys, "_segment"]
    running_total = agg_func("_value").over(
        _preceding_rows(Window.partitionBy(*segment_keys).orderBy(position_col))
    )
    prior_segments_total = agg_func("_value").over(
        _preceding_rows(Window.partitionBy(*keys).orderBy("_segment"))
    )
    seed_rows = (
        position_totals.groupBy(*segment_keys)
        .agg(agg_func("_value").alias("_value"))
        .select(*segment_keys, prior_segments_total.alias("_value"))
    )
    # A seed row has a null position, so it sorts first in its segment and initializes the running total.
    seeded = position_totals.unionByName(seed_rows, allowMissingColumns=True)
    return seeded.select(*keys, position_col, running_total.alias(output_col)).filter(
        F.col(position_col).isNotNull()
    )


def with_descending_rank(rows: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Rank all rows by an integer column in descending order. Ties share a rank, as in SQL ``RANK``.

    The input is read twice, so materialize it first if it is expensive to compute.
    """
    positioned = rows.withColumn("_position", F.bitwise_not(value_col))
    preceding_counts = exclusive_prefix_totals(
        positioned, [], "_position", F.sum, F.lit(1), output_col
    )
    return (
        skew_join(positioned, preceding_counts, "_position")
        .withColumn(output_col, coalesce_zero(output_col) + 1)
        .drop("_position")
    )


def with_row_number(
    rows: DataFrame, key: str, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key. The ordering must have no ties and the key must not be null."""
    segmented = _with_range_segment(rows, key, *order_by)
    segment_keys = [key, "_segment"]
    rows_before = coalesce_zero(
        F.sum("count").over(
            _preceding_rows(Window.partitionBy(key).orderBy("_segment"))
        )
    )
    offsets = (
        segmented.groupBy(*segment_keys)
        .count()
        .select(*segment_keys, rows_before.alias("_before"))
    )
    row_number = F.col("_before") + F.row_number().over(
        Window.partitionBy(*segment_keys).orderBy(*order_by)
    )
    return (
        segmented.join(offsets, segment_keys)
        .withColumn(output_col, row_number)
        .drop("_segment", "_before")
    )


def find_successors_within(
    rows: DataFrame, keys: Sequence[str], time_col: str, id_col: str, max_gap: timedelta
) -> DataFrame:
    """Return rows at most ``max_gap`` after the previous row in their group, adding ``previous_id`` and ``gap``.

    Rows are ordered by ``time_col``, then ``id_col``. Each segment's last row is copied into the next segment so
    that ``lag`` works across the boundary. The copy sorts first there, so it has no predecessor and is dropped.
    """
    order_by = [*keys, time_col, id_col]
    segmented = _with_range_segment(rows, *order_by)
    last_rows = segmented.groupBy("_segment").agg(
        F.max(F.struct(*order_by)).alias("last")
    )
    boundary_rows = last_rows.select(
        "last.*", (F.col("_segment") + 1).alias("_segment")
    )
    segment_window = Window.partitionBy(*keys, "_segment").orderBy(time_col, id_col)
    gap = elapsed(F.lag(time_col).over(segment_window), time_col)
    return (
        segmented.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumns({"previous_id": F.lag(id_col).over(segment_window), "gap": gap})
        .filter(F.col("gap") <= max_gap)
        .drop("_segment")
    )


def collapse_runs(
    rows: DataFrame,
    key: str,
    time_col: str,
    tie_breakers: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Collapse each key's consecutive rows with the same non-null value into runs, in time order (gaps and islands).

    Returns the key, a 1-based ``run_number``, the value, ``started_at``, ``next_started_at`` (null for the
    key's last run) and ``row_count``.
    """
    segment_keys = [key, "_segment"]
    time_window = Window.partitionBy(*segment_keys).orderBy(time_col, *tie_breakers)
    changes = materialize(
        _with_range_segment(
            rows.select(key, time_col, *tie_breakers, value_col),
            key,
            time_col,
            *tie_breakers,
        )
        .select(
            *segment_keys,
            value_col,
            *alias_columns(
                started_at=time_col,
                _offset=F.row_number().over(time_window) - 1,
                _size=F.count("*").over(Window.partitionBy(*segment_keys)),
                _repeats=F.lag(value_col)
                .over(time_window)
                .eqNullSafe(F.col(value_col)),
            ),
        )
        .filter(~F.col("_repeats")),
        "runs",
    )
    is_run_start = (F.col("_offset") > 0) | ~F.col("_continues")
    run_starts = changes.join(
        _segment_context(changes, key, value_col), segment_keys
    ).filter(is_run_start)

    segment_window = Window.partitionBy(*segment_keys).orderBy("_offset")
    index = F.col("_rows_before") + F.col("_offset")
    next_start = F.coalesce(
        F.lead(named_struct(index=index, at="started_at")).over(segment_window),
        "_later_start",
    )
    return run_starts.select(
        key,
        (F.col("_runs_before") + F.row_number().over(segment_window)).alias(
            "run_number"
        ),
        value_col,
        "started_at",
        next_start["at"].alias("next_started_at"),
        (F.coalesce(next_start["index"], "_rows") - index).alias("row_count"),
    )


def _segment_context(changes: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return, per segment, whether it continues a run, the preceding row and run counts, and the next run start."""
    asc_window = Window.partitionBy(key).orderBy("_segment")
    desc_window = Window.partitionBy(key).orderBy(F.desc("_segment"))
    change = named_struct(offset="_offset", at="started_at", value=value_col)
    segments = (
        changes.groupBy(key, "_segment", "_size")
        .agg(
            F.count("*").alias("changes"),
            F.min(change).alias("first"),
            F.min(F.when(F.col("_offset") > 0, change)).alias("second"),
            F.max(change).alias("last"),
        )
        .withColumns(
            {
                "_continues": is_true(
                    F.lag("last.value").over(asc_window) == F.col("first.value")
                ),
                "_rows_before": coalesce_zero(
                    F.sum("_size").over(_preceding_rows(asc_window))
                ),
            }
        )
    )
    new_run_count = F.col("changes") - F.col("_continues").cast("int")
    first_new_run = F.when(F.col("_continues"), F.col("second")).otherwise(
        F.col("first")
    )
    run_start = named_struct(
        index=F.col("_rows_before") + first_new_run["offset"], at=first_new_run["at"]
    )
    return segments.select(
        key,
        "_segment",
        "_continues",
        "_rows_before",
        coalesce_zero(F.sum(new_run_count).over(_preceding_rows(asc_window))).alias(
            "_runs_before"
        ),
        F.sum("_size").over(Window.partitionBy(key)).alias("_rows"),
        F.min(F.when(first_new_run.isNotNull(), run_start))
        .over(_preceding_rows(desc_window))
        .alias("_later_start"),
    )
