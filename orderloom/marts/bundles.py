"""Aggregate order lines into kit, bundle and box purchases.

A line belongs to at most one purchase, so all four kinds are computed in a single pass over the order lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.bundle_properties import BOX, KIT, KIND_OWN
from orderloom.catalog.products import BUNDLE
from orderloom.functions import built_once, named_struct
from orderloom.functions.money import parse_cents, round_to_integer
from orderloom.systems import (
    LEGACY,
    STOREFRONT,
    union_systems_in_separate_tasks,
    filter_by_system,
    join_orders,
)

# A legacy bundle that was sold as a single line, without components.
_UNITEMIZED = "unitemized"

# Indexes of the custom bundle fields in a line's properties array.
_NAME_AT = 0
_PRICE_AT = 1
_QUANTITY_AT = 3
_SKUS_AT = 4

_DETAIL_COLUMNS = (
    "bundle_line_id",
    "bundle_sku",
    "bundle_name",
    "price_cents",
    "quantity_ordered",
    "pre_tax_cents",
)


def _purchase_struct(kind: Column, **fields: Column) -> Column:
    null_defaults = dict.fromkeys(
        [*_DETAIL_COLUMNS, "stated_skus", "box_skus"], F.lit(None)
    )
    return named_struct(kind=kind, **{**null_defaults, **fields})


@built_once
def _kit_or_box_purchase() -> Column:
    """Build a purchase from the line's first bundle. Lines with different additional boxes are grouped separately."""
    bundle = F.get("bundle_properties", 0)
    return _purchase_struct(
        bundle["kind"],
        bundle_line_id=bundle["bundle_line_id"],
        bundle_sku=bundle["sku"],
        bundle_name=bundle["name"],
        price_cents=bundle["price_cents"],
        quantity_ordered=bundle["quantity"],
        pre_tax_cents=bundle["total_cents"],
        box_skus=F.array_distinct("bundle_properties.sku"),
    )


@built_once
def _custom_purchase(properties: str) -> Column:
    """Parse a custom bundle from the line's properties. Those without a price are not a bundle and yield null."""
    values = F.col(properties)["value"]
    price_cents = parse_cents(
        F.replace(F.get(values, _PRICE_AT), F.lit("$")), max_digits=9
    )
    quantity_text = F.trim(F.get(values, _QUANTITY_AT))
    quantity = F.when(
        quantity_text.rlike(r"\A[0-9]{1,6}\z"), quantity_text.try_cast("int")
    )
    purchase = _purchase_struct(
        F.lit(KIND_OWN),
        bundle_name=F.get(values, _NAME_AT),
        price_cents=price_cents,
        quantity_ordered=quantity,
        pre_tax_cents=price_cents * quantity,
        stated_skus=F.sort_array(F.split(F.get(values, _SKUS_AT), ",")),
    )
    return F.when(price_cents.isNotNull(), purchase)


@built_once
def _unitemized_purchase() -> Column:
    return _purchase_struct(
        F.lit(_UNITEMIZED),
        bundle_line_id=F.col("order_line_id"),
        bundle_sku=F.col("sku"),
        bundle_name=F.col("product_name"),
        price_cents=F.col("price_cents"),
        quantity_ordered=F.col("quantity_ordered"),
        pre_tax_cents=round_to_integer("pre_tax_cents"),
    )


def _line_kind() -> Column:
    return F.get("bundle_properties.kind", 0)


def _aggregate_purchases(lines: DataFrame, purchase: Column) -> DataFrame:
    """Aggregate lines into one row per distinct non-null ``purchase``, with its sorted component SKUs."""
    is_itemized = F.col("kind").isin(KIT, BOX)
    component_skus = F.sort_array(F.collect_list(F.when(is_itemized, F.col("sku"))))
    return (
        lines.select("order_id", "sku", F.inline(F.array(purchase)))
        .filter(F.col("kind").isNotNull())
        .groupBy("order_id", *_DETAIL_COLUMNS, "kind", "stated_skus", "box_skus")
        .agg(
            F.when(is_itemized, component_skus)
            .otherwise(F.col("stated_skus"))
            .alias("product_skus")
        )
        .drop("kind", "stated_skus", "box_skus")
        .distinct()
    )


def _itemized_purchases(sold_lines: DataFrame, kind: str) -> DataFrame:
    return _aggregate_purchases(
        sold_lines, F.when(_line_kind() == kind, _kit_or_box_purchase())
    )


def kit_purchases(legacy_sold_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per kit with components in the given orders, listing one SKU per component line."""
    return join_orders(_itemized_purchases(legacy_sold_lines, KIT), orders, LEGACY)


def box_purchases(storefront_sold_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per loyalty box with components in the given orders, listing one SKU per component line."""
    return join_orders(
        _itemized_purchases(storefront_sold_lines, BOX), orders, STOREFRONT
    )


def custom_purchases(storefront_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per distinct custom bundle in each of the given orders. Staged lines are sufficient as input."""
    purchases = _aggregate_purchases(storefront_lines, _custom_purchase("properties"))
    return join_orders(
        purchases.drop("bundle_line_id", "bundle_sku"), orders, STOREFRONT
    )


def unify_purchases(sold_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return purchases of all kinds for the given orders, with each order's member status and creation time.

    Each system is aggregated before the union because its lines are already partitioned by order.
    """
    purchase = (
        F.when(_line_kind() == KIND_OWN, _custom_purchase("bundle_properties"))
        .when(_line_kind().isNotNull(), _kit_or_box_purchase())
        .when(F.col("skuable_type") == BUNDLE, _unitemized_purchase())
    )

    def build_purchases(source: str) -> DataFrame:
        purchases = _aggregate_purchases(filter_by_system(sold_lines, source), purchase)
        return join_orders(purchases, orders, source, "member_status", "created_at")

    return union_systems_in_separate_tasks(
        build_purchases(STOREFRONT), build_purchases(LEGACY)
    )
