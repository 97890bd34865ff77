"""Reconciliation checks that legacy sales are neither dropped nor double-counted in the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions import alias_columns
from orderloom.functions.money import FRACTIONAL_CENTS, total
from orderloom.functions.text import parse_id, trim_white_space
from orderloom.legacy.kits import is_flagged_head
from orderloom.legacy.lines import with_revenue
from orderloom.operators.joins import skew_join
from orderloom.storefront.order_notes import legacy_reference

# Components are rounded individually, so their sum may differ from the kit price by this much.
_ROUNDING_TOLERANCE_CENTS = 1


def reconcile_migrated_orders(
    order_amounts: DataFrame, legacy_sales: DataFrame
) -> DataFrame:
    """Reconcile storefront orders from ``with_amounts`` against the legacy orders they reference.

    References are parsed more leniently here than when legacy duplicates are excluded, so ``not_excluded``
    flags a sale that is double-counted in the orders table.
    """
    references = (
        order_amounts.select(
            "order_id", "invoice_cents", legacy_reference().alias("written")
        )
        .withColumn("legacy_order_id", parse_id(trim_white_space("written")))
        .filter(F.col("legacy_order_id").isNotNull())
    )
    legacy_orders = legacy_sales.select(
        *alias_columns(
            legacy_order_id="order_id",
            legacy_invoice_cents="invoice_cents",
            copy_exists=F.lit(True),
        )
    )
    ref_counts = references.groupBy("legacy_order_id").agg(F.count("*").alias("claims"))
    finding = (
        F.when(F.col("copy_exists").isNull(), "missing")
        .when(F.col("claims") > 1, "claimed_twice")
        .when(
            F.ltrim("written") != F.col("legacy_order_id").cast("string"),
            "not_excluded",
        )
        .when(F.col("invoice_cents") == F.col("legacy_invoice_cents"), "matched")
        .otherwise("amount_differs")
    )
    return skew_join(
        references,
        ref_counts.join(legacy_orders, "legacy_order_id", "left"),
        "legacy_order_id",
    ).select(
        "order_id",
        "legacy_order_id",
        "claims",
        "invoice_cents",
        "legacy_invoice_cents",
        finding.alias("finding"),
    )


def reconcile_kits(sale_lines: DataFrame) -> DataFrame:
    """Compare each flagged kit header's price with its components' revenue, given lines after price allocation."""
    is_head = F.col("is_head") & is_flagged_head()
    head_line_id = F.when(is_head, F.col("order_line_id")).when(
        F.col("is_goods"), F.col("bundle_line_id")
    )
    aggregations = alias_columns(
        sku=F.max(F.when(is_head, F.col("sku"))),
        kit_cents=total(F.when(is_head, F.col("suggested_cents"))),
        component_count=F.count_if("is_goods"),
        allocated_cents=total(F.when(F.col("is_goods"), F.col("revenue_cents"))).cast(
            FRACTIONAL_CENTS
        ),
    )
    gap = F.col("kit_cents") - F.col("allocated_cents")
    finding = (
        F.when(F.col("component_count") == 0, "no_components")
        .when(F.abs(gap) <= _ROUNDING_TOLERANCE_CENTS, "balanced")
        .when(gap > 0, "under")
        .otherwise("over")
    )
    return (
        with_revenue(sale_lines)
        .withColumn("head_line_id", head_line_id)
        .dropna(subset="head_line_id")
        .groupBy("head_line_id", "order_id")
        .agg(*aggregations)
        .withColumns({"gap_cents": gap.cast(FRACTIONAL_CENTS), "finding": finding})
    )
