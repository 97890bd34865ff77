"""Identify and exclude legacy orders that duplicate storefront orders.

While both systems ran, storefront orders were copied into the legacy system so that commissions could be
paid there. The storefront order's note references the legacy copy, which is excluded to avoid double counting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import is_true, alias_columns
from orderloom.functions.money import coalesce_zero
from orderloom.storefront.order_notes import legacy_reference


def find_migrated_orders(headers: DataFrame) -> DataFrame:
    """Return each legacy ``order_id`` referenced by storefront orders, with its ``reference_count``.

    Apart from leading spaces, a reference must exactly match the ID's canonical decimal representation.
    """
    reference = F.ltrim(legacy_reference())
    valid_headers = headers.filter(reference.rlike(r"\A(0|-?[1-9][0-9]*)\z"))
    return valid_headers.groupBy(reference.try_cast("bigint").alias("order_id")).agg(
        F.count("*").alias("reference_count")
    )


def any_reference_is_null(headers: DataFrame) -> Column:
    """Check whether any storefront order has a null note, in which case any legacy order could be its copy."""
    return headers.filter(F.col("note").isNull()).exists()


def exclude_migrated_orders(
    sales: DataFrame, headers: DataFrame, ignore_null_references: bool = False
) -> DataFrame:
    """Return the legacy sales that are known not to duplicate a storefront order.

    Follows SQL ``NOT IN`` semantics: a single null note drops every sale unless ``ignore_null_references``
    is set. Nulls are checked separately so that the exclusion remains a plain hash anti-join.
    """
    unreferenced = sales.join(find_migrated_orders(headers), "order_id", "left_anti")
    return (
        unreferenced
        if ignore_null_references
        else unreferenced.filter(~any_reference_is_null(headers))
    )


def explain_exclusion(sales: DataFrame, headers: DataFrame) -> DataFrame:
    """Return each legacy sale's reference count and whether the strict and null-safe rules would keep it."""
    has_null_reference = any_reference_is_null(headers)
    reference_count = coalesce_zero("reference_count")
    is_copied = F.col("copied")
    return (
        sales.select("order_id")
        .join(find_migrated_orders(headers), "order_id", "left")
        .withColumn(
            "copied", F.when(reference_count > 0, True).when(~has_null_reference, False)
        )
        .select(
            "order_id",
            *alias_columns(
                reference_count=reference_count,
                copied=is_copied,
                kept_strict=is_true(~is_copied),
                kept_null_safe=~is_true(is_copied),
            ),
        )
    )


def filter_migration_headers(headers: DataFrame) -> DataFrame:
    """Return the few headers that ``exclude_migrated_orders`` needs: those with a null note or a legacy reference."""
    return headers.filter(~legacy_reference().eqNullSafe("")).select(
        "order_id", "note", "synced_at"
    )
