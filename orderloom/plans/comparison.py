"""Compare two warehouse builds row by row to find added, removed and changed rows."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.concurrency import run_concurrently
from orderloom.functions import alias_columns
from orderloom.functions.money import total
from orderloom.operators.frames import union_all
from orderloom.plans.storage import MARTS, StoredMarts
from orderloom.storefront.orders import summarize
from orderloom.systems import ORDER_KEY

ADDED = "added"
REMOVED = "removed"
CHANGED = "changed"


def diff_by_key(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per added, removed or changed key, comparing values with null-safe equality.

    The columns are ``change``, the structs ``old`` and ``new``, ``changed_columns`` and ``row_count`` (always 1).
    """
    before, after = F.col("old"), F.col("new")
    names_if_changed = (
        F.when(~before[name].eqNullSafe(after[name]), name)
        for name in sorted(new.columns)
    )
    row_struct = F.struct(*new.columns)
    changed_columns = F.array_compact(F.array(*names_if_changed))
    return (
        old.select(*keys, row_struct.alias("old"))
        .join(new.select(*keys, row_struct.alias("new")), list(keys), "full")
        .filter(~before.eqNullSafe(after))
        .select(
            F.when(before.isNull(), ADDED)
            .when(after.isNull(), REMOVED)
            .otherwise(CHANGED)
            .alias("change"),
            before,
            after,
            F.when(before.isNotNull() & after.isNotNull(), changed_columns).alias(
                "changed_columns"
            ),
            F.lit(1).cast("bigint").alias("row_count"),
        )
    )


def diff_without_key(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare the tables as multisets and return added and removed rows in the ``diff_by_key`` schema."""
    signed = (
        rows.select(*new.columns, F.lit(sign).alias("_surplus"))
        for rows, sign in ((old, -1), (new, 1))
    )
    count_delta = F.col("_surplus")
    row_struct = F.struct(*new.columns)
    return (
        union_all(signed)
        .groupBy(*new.columns)
        .agg(F.sum(count_delta).alias("_surplus"))
        .filter(count_delta != 0)
        .select(
            *alias_columns(
                change=F.when(count_delta > 0, ADDED).otherwise(REMOVED),
                old=F.when(count_delta < 0, row_struct),
                new=F.when(count_delta > 0, row_struct),
                changed_columns=F.lit(None).cast("array<string>"),
                row_count=F.abs(count_delta),
            )
        )
    )


def _select_comparison_columns(marts: StoredMarts, mart: str) -> DataFrame:
    rows = marts.read(mart).drop("bundle_properties")
    return summarize(rows) if MARTS[mart].key == ORDER_KEY else rows


def _summarize_changes(mart: str, changes: DataFrame, new_row_count: int) -> DataFrame:
    added, removed, changed = (
        total(F.when(F.col("change") == change_type, F.col("row_count")))
        for change_type in (ADDED, REMOVED, CHANGED)
    )
    column_names = (
        sorted(changes.schema["new"].dataType.names) if MARTS[mart].key else []
    )
    names_if_changed = (
        F.when(F.bool_or(F.array_contains("changed_columns", name)), name)
        for name in column_names
    )
    return changes.agg(
        *alias_columns(
            table_name=F.lit(mart),
            added_rows=added,
            removed_rows=removed,
            changed_rows=changed,
            unchanged_rows=new_row_count - added - changed,
            changed_columns=F.array_compact(
                F.array(*names_if_changed).cast("array<string>")
            ),
        )
    )


def compare_builds(
    old: StoredMarts, new: StoredMarts, target: str, marts: Collection[str] = MARTS
) -> DataFrame:
    """Write each mart's diff to a new directory ``<target>/<mart>`` and return one summary row per mart.

    Marts are compared on their commonly used columns, by key if they have one. Neither build is modified.
    """

    def compare_mart(mart: str) -> DataFrame:
        before = _select_comparison_columns(old, mart)
        after = _select_comparison_columns(new, mart)
        keys = MARTS[mart].key
        changes = (
            diff_by_key(before, after, keys)
            if keys
            else diff_without_key(before, after)
        )
        changes.write.parquet(f"{target}/{mart}")
        return _summarize_changes(
            mart,
            new.spark.read.schema(changes.schema).parquet(f"{target}/{mart}"),
            after.count(),
        )

    return union_all(run_concurrently(new.spark, compare_mart, marts))
