"""Classification, revenue and refunds for storefront order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.bundle_properties import BOX, KIND_OWN, bundle_property
from orderloom.catalog.variants import LOYALTY_BOX
from orderloom.functions import built_once, alias_columns
from orderloom.functions.money import FRACTIONAL_CENTS, cents
from orderloom.operators.joins import skew_join
from orderloom.storefront.orders import refunded_lines

CLASS_COLUMNS = (
    "order_line_id",
    "order_id",
    "product_id",
    "variant_id",
    "sku",
    "skuable_type",
    "catalog_id",
    "bundle_type",
    "product_tag",
    "price_cents",
    "line_price_cents",
)

_COLUMN_RENAMES = {
    "id": "order_line_id",
    "title": "product_name",
    "variant_title": "variant_name",
    "line_index": "order_line",
    "quantity": "quantity_ordered",
}


def stage_lines(store_order_lines: DataFrame) -> DataFrame:
    """Rename raw line columns to match the warehouse schema and add undiscounted prices in cents."""
    price_cols = {
        "price_cents": cents("price"),
        "line_price_cents": cents("price") * F.col("quantity"),
    }
    unused_cols = ("total_discount", "tax_lines", "synced_at")
    return (
        store_order_lines.withColumns(price_cols)
        .withColumnsRenamed(_COLUMN_RENAMES)
        .drop(*unused_cols)
    )


def sku_purchases(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join staged lines that have a SKU to the given orders, returning SKU, quantity, customer and order time."""
    sku_lines = lines.filter(F.col("sku") != "").select(
        "order_id", "sku", "quantity_ordered"
    )
    return skew_join(
        sku_lines,
        headers.select("order_id", "customer_id", "created_at"),
        "order_id",
        "inner",
    )


def classify_lines(lines: DataFrame, variant_index: DataFrame) -> DataFrame:
    """Add the bundle type and gift tag of each line's variant from ``catalog.variants.index_variants``.

    ``skuable_type`` and ``catalog_id`` are populated only if the line's ``product_id`` also matches the variant.
    Loyalty box parent lines are dropped because their revenue is allocated to their contents.
    """
    listing = F.try_element_at("listings", F.col("product_id"))
    return (
        skew_join(lines, variant_index, ["sku", "variant_id"])
        .filter(~F.col("bundle_type").eqNullSafe(LOYALTY_BOX))
        .withColumns(
            {
                "skuable_type": listing["skuable_type"],
                "catalog_id": listing["catalog_id"],
            }
        )
        .drop("listings")
    )


@built_once
def _bundle_properties() -> Column:
    def build_line_property(prop: Column) -> Column:
        return bundle_property(KIND_OWN, name=prop["name"], value=prop["value"])

    def build_box_property(box: Column) -> Column:
        return bundle_property(
            BOX,
            name=box["title"],
            bundle_line_id=box["box_line_id"],
            sku=box["sku"],
            quantity=box["quantity"],
            price_cents=box["price_dollars"] * 100,
            subtotal_cents=box["subtotal_dollars"] * 100,
            total_cents=box["total_dollars"] * 100,
        )

    has_props = F.size("properties") > 0
    return F.when(has_props, F.transform("properties", build_line_property)).otherwise(
        F.transform("boxes", build_box_property)
    )


@built_once
def _price_columns() -> list[Column]:
    """Build the line price columns. The order discount is the subtotal minus the pre-tax amount charged."""
    box_price = F.col("box_price")
    bundle_discount = F.col("allocated_cents")

    def get_box_amount(field: str, default: Column) -> Column:
        return F.when(box_price.isNotNull(), box_price[field]).otherwise(
            default.cast(FRACTIONAL_CENTS)
        )

    subtotal = get_box_amount(
        "subtotal_cents", F.col("line_price_cents") - bundle_discount
    )
    pre_tax = get_box_amount("pre_tax_cents", cents("pre_tax_price"))
    return alias_columns(
        bundle_discount_cents=get_box_amount("bundle_discount_cents", bundle_discount),
        subtotal_cents=subtotal,
        order_discount_cents=F.round(subtotal - pre_tax).cast(FRACTIONAL_CENTS),
        pre_tax_cents=pre_tax,
    )


def conform_sold_lines(lines: DataFrame) -> DataFrame:
    """Apply bundle, box and order discounts to the lines from ``loyalty_boxes.allocate_box_prices``."""
    return lines.select(
        "order_line_id",
        "order_id",
        "product_id",
        "catalog_id",
        "variant_id",
        "product_name",
        "variant_name",
        "sku",
        "order_line",
        "bundle_type",
        "product_tag",
        "box_price.bundle_line_id",
        "price_cents",
        "quantity_ordered",
        "line_price_cents",
        *_price_columns(),
        "fulfillable_quantity",
        "gift_card",
        _bundle_properties().alias("bundle_properties"),
    )


def filter_to_refunded_orders(lines: DataFrame, store_refunds: DataFrame) -> DataFrame:
    """Keep all lines of orders with at least one refunded line. Only these are needed to price refunds."""
    refunded = lines.join(
        refunded_lines(store_refunds).select("order_line_id").distinct(),
        "order_line_id",
    )
    return skew_join(
        lines, refunded.select("order_id").distinct(), "order_id", "left_semi"
    )


def conform_refunded_lines(
    store_refunds: DataFrame, sold_lines: DataFrame
) -> DataFrame:
    """Return refunded lines in cents with order and product details. Unmatched refunds are kept with nulls.

    ``pre_tax_refund_cents`` multiplies the refunded subtotal by the quantity even though that subtotal
    already covers all units. This is preserved for compatibility with existing reports;
    ``refund_price_cents`` is the amount actually refunded.
    """
    return skew_join(refunded_lines(store_refunds), sold_lines, "order_line_id").select(
        "refund_id",
        "order_line_id",
        "order_id",
        "sku",
        "product_id",
        "product_name",
        "restock_type",
        *alias_columns(
            refund_price_cents=cents("subtotal"),
            refund_quantity="quantity",
            refund_tax_cents=cents("total_tax"),
            pre_tax_refund_cents=cents("subtotal") * F.col("quantity"),
        ),
        "bundle_line_id",
        "bundle_properties",
    )
