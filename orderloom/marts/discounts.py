"""Discount codes with their terms, and the discounts applied to orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions import alias_columns
from orderloom.functions.money import cents
from orderloom.legacy.codes import DISCOUNT_SKU
from orderloom.operators.frames import elements
from orderloom.systems import LEGACY, STOREFRONT, union_systems, join_orders


def discount_info(store_price_rules: DataFrame) -> DataFrame:
    """Return one row per price rule code. For percentage rules, ``value_cents`` is in basis points."""
    return elements(store_price_rules, "discount_codes", "listed", "*").select(
        *alias_columns(
            discount_code_id="listed.id",
            price_rule_id="id",
            discount_code="listed.code",
            price_rule_title="title",
        ),
        "created_at",
        "starts_at",
        "ends_at",
        "target_type",
        "target_selection",
        "allocation_method",
        "prerequisite_subtotal_range",
        "prerequisite_quantity_range",
        "prerequisite_shipping_price_range",
        "value_type",
        cents("rule_value").alias("value_cents"),
    )


def redeemed_codes(headers: DataFrame, *order_columns: str) -> DataFrame:
    """Return one row per distinct discount code entry with a positive amount on a storefront order."""
    entries = headers.withColumn("entry", F.explode(F.array_distinct("discount_codes")))
    return entries.filter(F.col("entry.amount") > 0).select(
        "order_id",
        *order_columns,
        *alias_columns(
            code_index="entry.code_index",
            discount_code="entry.code",
            code_type="entry.code_type",
            discount_cents=cents("entry.amount"),
        ),
    )


def unify_discounts(
    codes: DataFrame, legacy_lines: DataFrame, orders: DataFrame
) -> DataFrame:
    """Union the redeemed codes and legacy discount lines for the given orders. Duplicate entries count once."""
    discount_lines = (
        legacy_lines.filter(
            (F.col("sku") == DISCOUNT_SKU) & (F.col("retail_cents") < 0)
        )
        .select(
            "order_id",
            *alias_columns(
                discount_name="product_name", discount_cents=-F.col("retail_cents")
            ),
        )
        .distinct()
    )
    order_columns = ("member_status", "created_at")
    return union_systems(
        join_orders(codes, orders, STOREFRONT, *order_columns),
        join_orders(discount_lines, orders, LEGACY, *order_columns),
    ).select(
        "source",
        "order_id",
        "code_index",
        "discount_code",
        "discount_name",
        "code_type",
        "discount_cents",
        *order_columns,
    )
