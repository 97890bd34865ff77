"""Unified orders and order lines from the storefront and legacy systems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.storefront.payments import is_not_test
from orderloom.systems import (
    LEGACY,
    STOREFRONT,
    union_systems,
    union_systems_in_separate_tasks,
    join_orders,
)

_LINE_COLUMNS = (
    "source",
    "order_line_id",
    "order_id",
    "order_number",
    "product_id",
    "catalog_id",
    "variant_id",
    "product_name",
    "variant_name",
    "sku",
    "order_line",
    "skuable_type",
    "bundle_type",
    "product_tag",
    "bundle_line_id",
    "price_cents",
    "quantity_ordered",
    "line_price_cents",
    "bundle_discount_cents",
    "subtotal_cents",
    "order_discount_cents",
    "pre_tax_cents",
    "fulfillable_quantity",
    "gift_card",
    "member_status",
    "bundle_properties",
)

# Columns of the orders table that are not in the v1 schema.
_ADDED_SINCE_V1 = (
    "redeemed_pop_up",
    "pv_cents",
    "referrer",
    "pws",
    "party_web_alias",
    "token",
    "cart_token",
    "landing_site_base_url",
    "browser_ip",
    "user_agent",
)


def unify_orders(storefront_orders: DataFrame, legacy_sales: DataFrame) -> DataFrame:
    """Union the conformed orders from both systems using the storefront schema, excluding test orders."""
    legacy_orders = legacy_sales.withColumn("shipping_tax_cents", F.lit(0))
    unioned = union_systems(storefront_orders.filter(is_not_test()), legacy_orders)
    return unioned.drop("discount_refund_cents", "pv_refund_cents")


def unify_orders_v1(storefront_orders: DataFrame, legacy_sales: DataFrame) -> DataFrame:
    """Union the orders from both systems using the narrower v1 schema, keeping test orders and refunded discounts."""
    return union_systems(storefront_orders, legacy_sales).drop(
        "pv_refund_cents", *_ADDED_SINCE_V1
    )


def filter_processed(orders: DataFrame) -> DataFrame:
    """Return orders that have shipped or have no fulfilment status yet."""
    status = F.col("fulfillment_status")
    return orders.filter(status.isNull() | ~status.isin("cancelled", "unfulfilled"))


def filter_processed_v1(orders: DataFrame) -> DataFrame:
    """Return paid orders regardless of fulfilment status (the v1 version of ``filter_processed``)."""
    return orders.filter(F.col("financial_status") == "paid")


def unify_lines(
    storefront_lines: DataFrame, legacy_lines: DataFrame, orders: DataFrame
) -> DataFrame:
    """Union the conformed lines of the given orders, adding the order number and member status.

    Each system is joined before the union because its lines are already partitioned by order.
    """
    order_columns = ("order_number", "member_status")
    return union_systems_in_separate_tasks(
        join_orders(storefront_lines, orders, STOREFRONT, *order_columns),
        join_orders(legacy_lines.drop("member_status"), orders, LEGACY, *order_columns),
    ).select(*_LINE_COLUMNS)
