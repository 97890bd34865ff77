"""Entry points for running reports against a source folder.

Pass the target of a completed build as ``warehouse`` to read its marts instead of recomputing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.legacy.orders import compute_net_volumes
from orderloom.plans.views import Views
from orderloom.plans.warehouse import open_views
from orderloom.reports import audiences, members, products, promotions, revenue, taxes
from orderloom.sources import scratch


def monthly_revenue_rollup(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return revenue, discounts and refunds per bonus period, system and buyer status, with subtotals."""
    return revenue.monthly_rollup(
        open_views(spark, source_dir, warehouse).processed_orders
    )


def daily_net_cash(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return a gap-filled daily series of invoiced and refunded amounts, with trailing and running totals."""
    views = open_views(spark, source_dir, warehouse)
    return revenue.daily_cash(views.processed_orders, views.refunds)


def refund_lag_profile(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return purchase-to-refund lag statistics per system and bonus period."""
    views = open_views(spark, source_dir, warehouse)
    return revenue.refund_lags(views.refunds, views.orders)


def sales_tax_by_state(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return sales tax collected and refunded per state and month, counting refunds in the month issued."""
    views = open_views(spark, source_dir, warehouse)
    refunds = taxes.refunded_tax(views.raw["store_refunds"], views.legacy_orders)
    return taxes.tax_by_state(views.processed_orders, refunds)


def approx_order_value_quantiles(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return approximate order value quantiles per system and bonus period."""
    return revenue.order_value_quantiles(
        open_views(spark, source_dir, warehouse).processed_orders
    )


def product_net_sales(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return units and revenue per SKU and bonus period across both systems, after allocation and refunds."""
    views = open_views(spark, source_dir, warehouse)
    return products.net_sales(
        views.sold_lines, views.refunded_lines, views.processed_orders
    )


def top_products_by_category(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the five best-selling products per category and bonus period."""
    catalog_products = Views.read(spark, source_dir).catalog_products
    return products.best_sellers(
        product_net_sales(spark, source_dir, warehouse), catalog_products
    )


def bundle_sales_by_type(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return bundle purchases per system, month and bundle type, without double counting."""
    views = open_views(spark, source_dir, warehouse)
    return products.bundle_sales(views.bundle_purchases, views.bundle_variants)


def sku_pair_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return SKU pairs bought together on the storefront, as candidates for new bundles."""
    return products.sku_affinity(Views.read(spark, source_dir).sku_purchases)


def discount_code_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return usage, discount cost and revenue per price rule, plus redemptions outside its active dates."""
    views = Views.read(spark, source_dir)
    return promotions.price_rule_performance(
        views.raw["store_price_rules"], views.order_amounts
    )


def party_sales(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the sales, guest count and host of each selling party."""
    return promotions.party_totals(
        open_views(spark, source_dir, warehouse).processed_orders
    )


def member_period_volume(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return each member's own orders and qualifying volume per bonus period, across both systems."""
    views = open_views(spark, source_dir, warehouse)
    return members.period_volumes(
        views.processed_orders, compute_net_volumes(views.legacy_orders)
    )


def member_cohort_retention(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return retention by period for each monthly cohort of purchasing members."""
    return members.cohort_retention(member_period_volume(spark, source_dir, warehouse))


def member_lifetime_value(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return each member's lifetime purchase metrics and overall rank by value."""
    return members.lifetime_values(
        open_views(spark, source_dir, warehouse).processed_orders
    )


def member_status_history(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Reconstruct each member's status history from the status recorded on their orders."""
    return members.status_spells(open_views(spark, source_dir, warehouse).orders)


def subscription_streaks(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return each subscriber's streaks of consecutive monthly subscription orders and whether they have lapsed."""
    return members.subscription_runs(
        open_views(spark, source_dir, warehouse).processed_orders
    )


def approx_active_buyers(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Estimate buyers per month and trailing window from sketches written to ``<target_dir>/buyer_sketches``."""
    sketches = audiences.monthly_buyer_sketches(
        Views.read(spark, source_dir).real_order_headers
    )
    path = f"{target_dir or scratch.new_folder(spark, 'audiences')}/buyer_sketches"
    return audiences.trailing_buyers(scratch.write_table(sketches, path))


def approx_category_buyer_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the number of customers shared by each pair of product categories."""
    views = Views.read(spark, source_dir)
    sketches = audiences.category_buyer_sketches(
        views.storefront_lines, views.real_order_headers, views.catalog_products
    )
    return audiences.category_overlaps(sketches)
