"""Transform raw legacy order lines into sale and refund lines conformed to the storefront schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.bundle_properties import KIT, bundle_property
from orderloom.functions import built_once
from orderloom.functions.money import FRACTIONAL_CENTS, cents
from orderloom.legacy import codes
from orderloom.legacy.kits import is_flagged_head
from orderloom.legacy.orders import is_refund
from orderloom.operators.joins import broadcast_if_small, skew_join
from orderloom.sources.raw import exclude_deleted

STAGED_COLUMNS = (
    "order_line_id",
    "order_id",
    "order_line",
    "kit_line",
    "sku",
    "sku_id",
    "catalog_id",
    "product_name",
    "component_status",
    "promo_id",
    "sales_category",
    "quantity_ordered",
    "quantity_returned",
    "quantity_shipped",
    *codes.PRICE_COLUMNS,
    "sales_price_cents",
    "taxable_price_cents",
    "currency_code",
    "member_status",
    "updated_at",
)

_COLUMN_RENAMES = {
    "id": "order_line_id",
    "order_number": "order_id",
    "item_code": "sku",
    "flag_2": "component_status",
    "last_update_time": "updated_at",
}
_PRICES = {
    **codes.PRICE_COLUMNS,
    "sales_price_cents": "sales_price",
    "taxable_price_cents": "taxable_price",
}


def enrich_lines(legacy_order_lines: DataFrame, price_list: DataFrame) -> DataFrame:
    """Join non-deleted lines to the catalog on SKU and convert unit prices to cents."""
    lines = exclude_deleted(legacy_order_lines).withColumnsRenamed(_COLUMN_RENAMES)
    prices = {name: cents(dollars) for name, dollars in _PRICES.items()}
    return (
        skew_join(lines, broadcast_if_small(price_list), "sku")
        .withColumns(
            {**prices, "product_name": F.coalesce("catalog_name", "item_name_1")}
        )
        .drop(
            *_PRICES.values(), "catalog_name", "item_name_1", "is_deleted", "synced_at"
        )
    )


def join_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join lines to their staged orders. Unmatched lines get null order columns.

    ``currency_code`` and ``member_status`` are left null before the first detailed bonus period.
    """
    is_detailed_period = F.col("bonus_period") >= codes.FIRST_DETAILED_PERIOD
    order_details = orders.select(
        "order_id",
        "original_order",
        "bonus_period",
        "entered_at",
        is_refund().alias("is_refund"),
        F.col("member_status").alias("order_member_status"),
        F.when(is_detailed_period, F.col("currency_code")).alias("currency_code"),
        F.when(is_detailed_period, F.col("member_status")).alias("member_status"),
    )
    return skew_join(lines, order_details, "order_id")


@built_once
def _price_columns() -> dict[str, Column]:
    """Build price and revenue columns. Kit components use list price and allocated revenue; other lines use retail."""
    kit = F.col("kit")
    in_kit = kit.isNotNull()
    price_cents = F.when(in_kit, F.col("list_price_cents")).otherwise(
        F.col("retail_cents")
    )
    line_price_cents = price_cents * F.col("quantity_ordered")
    allocation = F.when(in_kit, F.col("allocated_cents"))
    revenue = F.when(F.col("kit_line") > 0, allocation).otherwise(line_price_cents)
    kit_property = bundle_property(
        KIT,
        name=kit["kit_name"],
        bundle_line_id=kit["bundle_line_id"],
        sku=kit["kit_sku"],
        quantity=kit["quantity"],
        price_cents=kit["price_cents"],
        total_cents=kit["total_cents"],
    )
    return {
        "bundle_line_id": kit["bundle_line_id"],
        "price_cents": price_cents,
        "line_price_cents": line_price_cents,
        "revenue_cents": revenue.cast(FRACTIONAL_CENTS),
        "bundle_properties": F.when(in_kit, F.array(kit_property)),
    }


def with_revenue(lines: DataFrame) -> DataFrame:
    """Add price columns and ``is_goods`` to allocated lines. Kit heads and accounting adjustments are not goods."""
    is_goods = (
        ~F.col("sku").isin(codes.DISCOUNT_SKU, codes.REWARD_CREDIT_SKU)
        & ~is_flagged_head()
    )
    return lines.withColumns({"is_goods": is_goods, **_price_columns()})


def _priced_goods(lines: DataFrame) -> DataFrame:
    return with_revenue(lines).filter("is_goods")


def conform_sold_lines(lines: DataFrame) -> DataFrame:
    """Filter allocated sale lines to goods and conform their price columns to the storefront schema.

    Legacy order discounts are recorded as separate lines, so they are not allocated to the goods.
    """
    revenue = F.col("revenue_cents")
    bundle_discount = F.when(
        F.col("kit_line") > 0, F.col("line_price_cents") - revenue
    ).otherwise(0)
    return _priced_goods(lines).select(
        "order_line_id",
        "order_id",
        "catalog_id",
        "product_name",
        "sku",
        "skuable_type",
        "order_line",
        "bundle_line_id",
        "price_cents",
        "quantity_ordered",
        "line_price_cents",
        bundle_discount.cast(FRACTIONAL_CENTS).alias("bundle_discount_cents"),
        revenue.alias("subtotal_cents"),
        F.when(revenue.isNotNull(), 0)
        .cast(FRACTIONAL_CENTS)
        .alias("order_discount_cents"),
        revenue.alias("pre_tax_cents"),
        "member_status",
        "bundle_properties",
    )


def conform_refunded_lines(lines: DataFrame) -> DataFrame:
    """Filter allocated refund lines to goods and set ``order_id`` to the original sale's ID."""
    return _priced_goods(lines).select(
        "order_line_id",
        F.col("original_order").alias("order_id"),
        "catalog_id",
        "product_name",
        "sku",
        "order_line",
        "bundle_line_id",
        F.col("price_cents").alias("refund_price_cents"),
        F.col("quantity_ordered").alias("refund_quantity"),
        "quantity_returned",
        "line_price_cents",
        F.col("revenue_cents").alias("pre_tax_refund_cents"),
        "bundle_properties",
    )
