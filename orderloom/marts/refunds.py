"""Refund payments and refunded lines from both systems. Neither is filtered by the orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import FRACTIONAL_CENTS
from orderloom.systems import union_systems


def unify_refunds(
    storefront_refunds: DataFrame, legacy_refunds: DataFrame
) -> DataFrame:
    """Return one row per storefront refund transaction and per paid legacy refund order."""
    return union_systems(
        storefront_refunds.drop("transaction_id"),
        legacy_refunds.drop("refund_order_id"),
    )


def unify_refunded_lines(
    storefront_lines: DataFrame, legacy_lines: DataFrame
) -> DataFrame:
    """Union all refunded lines. Legacy lines have no storefront product, so their catalog ID is used instead."""
    return union_systems(
        storefront_lines, legacy_lines.withColumnRenamed("catalog_id", "product_id")
    ).select(
        "source",
        "order_id",
        "order_line_id",
        "refund_id",
        "sku",
        "product_id",
        "product_name",
        "restock_type",
        "refund_price_cents",
        "refund_quantity",
        "refund_tax_cents",
        F.col("pre_tax_refund_cents").cast(FRACTIONAL_CENTS),
        "bundle_line_id",
        "bundle_properties",
    )
