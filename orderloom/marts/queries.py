"""Entry points that build marts and intermediate views from a source directory.

Each ``*_mart`` function writes its full table under ``target`` (see ``Warehouse``), superseding any previous
version, and returns rows from the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.marts import bundles, migration
from orderloom.plans.views import Views, publish
from orderloom.plans.warehouse import Warehouse
from orderloom.storefront.orders import summarize


def orders_mart(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    ignore_null_references: bool = False,
) -> DataFrame:
    """Build the unified orders table, excluding test orders and legacy copies of storefront orders.

    A null storefront note drops every legacy order unless ``ignore_null_references`` is set.
    """
    warehouse = Warehouse(
        spark, source_dir, target, ignore_null_references=ignore_null_references
    )
    return summarize(warehouse.write("orders"))


def orders_mart_null_safe(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build the ``orders_null_safe`` table, which keeps legacy orders even if a storefront note is null."""
    warehouse = Warehouse(spark, source_dir, target, ignore_null_references=True)
    return summarize(warehouse.write("orders", stored_as="orders_null_safe"))


def processed_orders_mart(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build the table of orders that have shipped or have no fulfilment status yet."""
    return summarize(Warehouse(spark, source_dir, target).write("processed_orders"))


def order_lines_mart(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build the unified order lines table, with kit and box prices allocated to their components."""
    return (
        Warehouse(spark, source_dir, target)
        .write("order_lines")
        .drop("bundle_properties")
    )


def order_line_refunds_mart(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build the table of refunded lines from both systems."""
    return (
        Warehouse(spark, source_dir, target)
        .write("order_line_refunds")
        .drop("bundle_properties")
    )


def refunds_mart(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """The refund payments of both systems."""
    return Warehouse(spark, source_dir, target).write("refunds")


def bundle_variants_mart(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build the table of bundles found in the storefront, the catalog or both."""
    return Warehouse(spark, source_dir, target).write("bundle_variants")


def product_variants_mart(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build the table of catalog products and their storefront variants, excluding bundles."""
    return Warehouse(spark, source_dir, target).write("product_variants")


def members_mart(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build the table of storefront customers, enriched with their legacy member records."""
    return Warehouse(spark, source_dir, target).write("members")


def discount_info_mart(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build the table of discount codes and their price rule terms."""
    return Warehouse(spark, source_dir, target).write("discount_info")


def order_discounts_mart(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build the table of order discounts from both systems."""
    return Warehouse(spark, source_dir, target).write("order_discounts")


def reward_credits_mart(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build the table of party rewards redeemed in both systems."""
    return Warehouse(spark, source_dir, target).write("reward_credits")


def bundle_purchases_mart(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build the table of purchased kits, bundles and loyalty boxes with their components."""
    return Warehouse(spark, source_dir, target).write("bundle_purchases")


def orders_mart_v1(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build the v1 orders table, which includes test orders and refunded discounts."""
    return summarize(Warehouse(spark, source_dir, target, "v1").write("orders"))


def processed_orders_mart_v1(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build the v1 processed orders table, where processed means paid."""
    paid_orders = Warehouse(spark, source_dir, target, "v1").write("processed_orders")
    return paid_orders.select(
        "source",
        "order_id",
        "member_id",
        "bonus_period",
        "created_at",
        "financial_status",
        "fulfillment_status",
        "subtotal_cents",
        "subtotal_refund_cents",
        "invoice_cents",
        "refund_cents",
        "net_cents",
        "test",
    )


def order_lines_mart_v1(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build the v1 order lines table, which includes test orders and omits member status."""
    return (
        Warehouse(spark, source_dir, target, "v1")
        .write("order_lines")
        .drop("bundle_properties")
    )


def bundle_variants_mart_v1(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build the v1 bundle variants table, which omits the storefront product type."""
    return Warehouse(spark, source_dir, target, "v1").write("bundle_variants")


def members_mart_v1(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build the v1 members table, which omits phone numbers."""
    return Warehouse(spark, source_dir, target, "v1").write("members")


def order_discounts_mart_v1(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build the v1 order discounts table, which includes test orders."""
    return Warehouse(spark, source_dir, target, "v1").write("order_discounts")


def reward_credits_mart_v1(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build the v1 rewards table, with gift-card payments in dollars and legacy credits in cents."""
    return Warehouse(spark, source_dir, target, "v1").write("reward_credits")


def bundle_purchases_mart_v1(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """The earlier-generation bundle purchases, with those of test orders."""
    return Warehouse(spark, source_dir, target, "v1").write("bundle_purchases")


def migrated_order_exclusion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which legacy sales duplicate storefront orders and how null notes affect their exclusion."""
    views = Views.read(spark, source_dir)
    return migration.explain_exclusion(views.legacy_sales, views.order_headers)


def legacy_reward_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the reward credits redeemed on processed legacy orders."""
    return publish(spark, source_dir, "legacy_reward_credits")


def storefront_reward_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the pop-up reward codes redeemed on processed storefront orders."""
    return publish(spark, source_dir, "storefront_reward_credits")


def gift_card_uses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the gift-card payments on processed storefront orders."""
    return publish(spark, source_dir, "gift_card_uses")


def legacy_kit_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per legacy kit sold, with its components."""
    views = Views.read(spark, source_dir)
    return bundles.kit_purchases(views.legacy_sold_lines, views.orders)


def custom_bundle_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the custom bundles built by storefront buyers, reconstructed from order line properties."""
    views = Views.read(spark, source_dir)
    return bundles.custom_purchases(views.classified_lines, views.orders)


def loyalty_box_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per loyalty box sold, with its components."""
    views = Views.read(spark, source_dir)
    return bundles.box_purchases(views.briefly_boxed_lines, views.orders)
