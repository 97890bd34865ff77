"""Storefront views over a source directory. Views used by downstream jobs are also published by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions import alias_columns
from orderloom.plans.views import Views, publish
from orderloom.storefront import discounts, lines, loyalty_boxes, order_notes, orders


def storefront_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return non-deleted storefront products with the catalog id and sub-category from their metafields."""
    return publish(spark, source_dir, "storefront_products").drop("tags", "variants")


def storefront_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return non-deleted storefront customers with member ids, status, site tags and default address as columns."""
    return publish(spark, source_dir, "storefront_customers")


def storefront_line_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return storefront lines classified as products or bundles, with their catalog id. Excludes loyalty boxes."""
    return Views.read(spark, source_dir).classified_lines.select(*lines.CLASS_COLUMNS)


def storefront_bundle_discounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the amount of each bundle discount on each storefront line."""
    return discounts.bundle_discounts(Views.read(spark, source_dir).lines_with_terms)


def loyalty_box_properties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return storefront lines with the loyalty boxes referenced in their discount titles."""
    return loyalty_boxes.box_links(Views.read(spark, source_dir).lines_with_boxes)


def loyalty_box_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocate each loyalty box's price across its items in proportion to their prices."""
    return loyalty_boxes.allocation_table(
        Views.read(spark, source_dir).lines_with_box_prices
    )


def storefront_lines_conformed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return storefront lines priced after bundle, loyalty-box and order discounts."""
    return publish(spark, source_dir, "storefront_lines_conformed").drop(
        "bundle_properties"
    )


def storefront_line_refunds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return refunded storefront lines with their order, product and amounts in cents."""
    return publish(spark, source_dir, "storefront_line_refunds").drop(
        "bundle_properties"
    )


def storefront_refunds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return paid storefront refunds in local time, joined to their headers."""
    return publish(spark, source_dir, "storefront_refunds")


def storefront_order_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recompute each storefront order's totals from its lines, taxes, shipping, codes and payments."""
    return Views.read(spark, source_dir).order_amounts.select(
        "order_id", *orders.AMOUNT_COLUMNS
    )


def storefront_order_refund_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each storefront order's refunds, split into goods, tax, shipping and other adjustments."""
    views = Views.read(spark, source_dir)
    orders_with_refunds = orders.with_refund_amounts(
        views.order_headers, views.raw["store_refunds"], views.raw["store_order_lines"]
    )
    return orders_with_refunds.select("order_id", *orders.REFUND_COLUMNS)


def storefront_order_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive each storefront order's types, buyer status and qualifying volume from its tags and metafields."""
    views = Views.read(spark, source_dir)
    labelled_orders = orders.with_labels(
        views.order_headers, views.raw["store_metafields"]
    )
    return labelled_orders.select("order_id", *orders.LABEL_COLUMNS)


def storefront_order_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse party, sponsor and referral attributes and cross-system references from each order's text."""
    headers = Views.read(spark, source_dir).order_headers
    return headers.select(
        "order_id",
        *alias_columns(
            **order_notes.attribute_columns(), **order_notes.reference_columns()
        ),
    )


def storefront_orders_conformed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the commonly used columns of the wide storefront orders table; the published view has all columns."""
    return orders.summarize(publish(spark, source_dir, "storefront_orders_conformed"))
