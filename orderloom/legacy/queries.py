"""Legacy views over a source directory. Views used by downstream jobs are also published by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.legacy import kits
from orderloom.plans.views import Views, publish


def legacy_orders_staged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return non-deleted legacy order headers with amounts in cents and parsed dates and timestamps."""
    return publish(spark, source_dir, "legacy_orders_staged")


def legacy_lines_staged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return non-deleted legacy lines enriched with catalog data and their order's currency and member status."""
    return publish(spark, source_dir, "legacy_lines_staged")


def legacy_members_staged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return deduplicated legacy member records."""
    return publish(spark, source_dir, "legacy_members_staged")


def legacy_sale_refund_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return legacy sales joined to their refund orders, if any."""
    return publish(spark, source_dir, "legacy_sale_refund_pairs")


def legacy_refunds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return paid legacy refunds with the order ID of the original sale."""
    return publish(spark, source_dir, "legacy_refunds")


def legacy_orders_conformed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return legacy sales net of refunds, with storefront statuses and tags."""
    return publish(spark, source_dir, "legacy_orders_conformed")


def legacy_kit_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return kit heads and components on legacy sales and refunds, linking each component to its preceding head."""
    return kits.filter_kit_lines(Views.read(spark, source_dir).lines_with_kits())


def legacy_kit_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocate the price of each sold legacy kit to its components in proportion to list price."""
    return publish(spark, source_dir, "legacy_kit_allocation").drop(
        "member_status", "entry_date"
    )


def legacy_refund_kit_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocate the price of each returned legacy kit to its components in proportion to list price."""
    return publish(spark, source_dir, "legacy_refund_kit_allocation").drop(
        "member_status", "entry_date"
    )


def legacy_kit_properties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each sold or refunded legacy component with its parent kit as a nested column."""
    return kits.build_kit_properties(
        Views.read(spark, source_dir).lines_with_kit_prices()
    )


def legacy_lines_conformed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform legacy sale lines to the storefront schema, dropping kit heads and moving kit revenue to components."""
    return publish(spark, source_dir, "legacy_lines_conformed").drop(
        "bundle_properties"
    )


def legacy_line_refunds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return refunded legacy lines with the original sale's order ID and kit refunds allocated to components."""
    return publish(spark, source_dir, "legacy_line_refunds").drop("bundle_properties")
