"""Audit jobs that read from a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.audits import legacy, payments, sources
from orderloom.plans.views import Views
from orderloom.sources import scratch
from orderloom.sources.raw import RawTables


def source_integrity_report(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Count duplicate and orphaned rows, and write their keys to ``<target>/failing_keys``."""
    raw = RawTables(spark, source_dir)
    failures_path = f"{target or scratch.new_folder(spark, 'integrity')}/failing_keys"
    return sources.summarize_integrity_checks(
        raw, scratch.write_table(sources.failing_keys(raw), failures_path)
    )


def source_sync_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report sync lag per source table and month, to help size the refresh lookback window."""
    return sources.compute_sync_lag(RawTables(spark, source_dir))


def sku_mapping_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report SKUs sold in either system that have no catalog match, with their gross sales."""
    views = Views.read(spark, source_dir)
    return sources.find_unmapped_skus(views.raw, views.catalog_products)


def order_total_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find storefront orders whose payments do not match their lines, discounts, shipping and taxes."""
    return payments.find_payment_mismatches(Views.read(spark, source_dir).order_amounts)


def refund_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the amount due with the amount paid for each storefront refund."""
    raw = RawTables(spark, source_dir)
    return payments.reconcile_refunds(raw["store_refunds"], raw["store_transactions"])


def duplicate_charges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find storefront charges duplicated within ten minutes, which inflate the invoice total."""
    return payments.find_duplicate_charges(
        RawTables(spark, source_dir)["store_transactions"]
    )


def migration_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile storefront orders against their copies in the legacy system."""
    views = Views.read(spark, source_dir)
    return legacy.reconcile_migrated_orders(views.order_amounts, views.legacy_sales)


def kit_allocation_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that each legacy kit's price is fully allocated to its components, and report any difference."""
    return legacy.reconcile_kits(
        Views.read(spark, source_dir).lines_with_kit_prices(is_refund=False)
    )
