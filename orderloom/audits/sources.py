"""Data quality checks on raw tables: duplicate keys, referential integrity, late arrivals and unmapped SKUs."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import is_true, alias_columns
from orderloom.functions.dates import elapsed, month_start, interval_seconds
from orderloom.functions.money import cents, total
from orderloom.legacy.codes import DISCOUNT_SKU, REWARD_CREDIT_SKU
from orderloom.operators.frames import union_all
from orderloom.operators.joins import broadcast_if_small
from orderloom.sources.raw import exclude_deleted
from orderloom.storefront.orders import refunded_lines
from orderloom.systems import union_systems


class TableColumn(NamedTuple):
    """A column of a raw table."""

    table: str
    column: str

    def labels(self) -> list[Column]:
        """Return the table and column names as literal columns."""
        return alias_columns(
            table_name=F.lit(self.table), column_name=F.lit(self.column)
        )


UNIQUE_KEYS = (
    TableColumn("store_transactions", "id"),
    TableColumn("store_metafields", "id"),
    TableColumn("legacy_members", "member_id"),
)
FOREIGN_KEYS = {
    TableColumn("legacy_order_lines", "order_number"): TableColumn(
        "legacy_orders", "order_number"
    ),
    TableColumn("legacy_orders", "original_order"): TableColumn(
        "legacy_orders", "order_number"
    ),
    TableColumn("legacy_orders", "member_id"): TableColumn(
        "legacy_members", "member_id"
    ),
    TableColumn("legacy_members", "sponsor_id"): TableColumn(
        "legacy_members", "member_id"
    ),
    TableColumn("store_order_lines", "order_id"): TableColumn("store_orders", "id"),
    TableColumn("store_transactions", "order_id"): TableColumn("store_orders", "id"),
    TableColumn("store_refunds", "order_id"): TableColumn("store_orders", "id"),
    TableColumn("store_orders", "customer_id"): TableColumn("store_customers", "id"),
    TableColumn("store_transactions", "refund_id"): TableColumn("store_refunds", "id"),
}
_REFUNDED_LINES = TableColumn("store_refunds", "line_refunds")

# The column in each table that records when a row last changed in the source system.
CHANGE_TIMESTAMP_COLUMNS = (
    TableColumn("store_orders", "updated_at"),
    TableColumn("store_customers", "updated_at"),
    TableColumn("store_metafields", "updated_at"),
    TableColumn("store_transactions", "created_at"),
    TableColumn("store_refunds", "created_at"),
)

# Strictly more than one day, at whole-second precision.
_LATE_ARRIVAL_THRESHOLD = timedelta(days=1, seconds=1)

_CHECK_KEY_COLUMNS = ["table_name", "column_name"]


def _find_duplicate_keys(raw: Mapping[str, DataFrame]) -> DataFrame:
    keys = union_all(
        raw[field.table].select(*field.labels(), *alias_columns(key=field.column))
        for field in UNIQUE_KEYS
    )
    return (
        keys.groupBy(*_CHECK_KEY_COLUMNS, "key")
        .agg((F.count("*") - 1).alias("failed_rows"))
        .filter("failed_rows > 0")
    )


def _find_orphaned_keys(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Find orphaned foreign keys using a single aggregation and anti-join, with one row per key and check."""
    child_keys = union_all(
        raw[child.table].select(
            *child.labels(),
            *alias_columns(parent=F.lit(parent.table), key=child.column),
        )
        for child, parent in FOREIGN_KEYS.items()
    )
    parent_keys = union_all(
        raw[parent.table].select(
            *alias_columns(parent=F.lit(parent.table), key=parent.column)
        )
        for parent in sorted(set(FOREIGN_KEYS.values()))
    )
    return (
        child_keys.filter(F.col("key").isNotNull())
        .groupBy(*_CHECK_KEY_COLUMNS, "parent", "key")
        .agg(F.count("*").alias("failed_rows"))
        .join(parent_keys, ["parent", "key"], "left_anti")
        .drop("parent")
    )


def _find_orphaned_refund_lines(raw: Mapping[str, DataFrame]) -> DataFrame:
    order_line_ids = raw["store_order_lines"].select(F.col("id").alias("order_line_id"))
    return (
        refunded_lines(raw["store_refunds"])
        .filter(F.col("order_line_id").isNotNull())
        .join(order_line_ids, "order_line_id", "left_anti")
        .select(
            *_REFUNDED_LINES.labels(),
            *alias_columns(key="refund_id", failed_rows=F.lit(1)),
        )
        .distinct()
    )


def failing_keys(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Return each duplicate or orphaned ``key`` with its ``failed_rows`` count, including soft-deleted rows.

    For refunds that reference a missing order line, the key is the refund id.
    """
    return union_all(
        [
            _find_duplicate_keys(raw),
            _find_orphaned_keys(raw),
            _find_orphaned_refund_lines(raw),
        ]
    )


def summarize_integrity_checks(
    raw: Mapping[str, DataFrame], failures: DataFrame
) -> DataFrame:
    """Aggregate the output of ``failing_keys`` to one row per check, including checks that passed."""
    rules = dict.fromkeys(UNIQUE_KEYS, "unique") | dict.fromkeys(
        [*FOREIGN_KEYS, _REFUNDED_LINES], "reference"
    )

    def build_check_rows(table: str) -> DataFrame:
        checks = [
            F.struct(*field.labels(), F.lit(rule).alias("rule_name"))
            for field, rule in rules.items()
            if field.table == table
        ]
        row_count_df = raw[table].agg(F.count("*").alias("checked_rows"))
        return row_count_df.select(F.inline(F.array(*checks)), "checked_rows")

    tables = sorted({field.table for field in rules})
    return (
        union_all([*map(build_check_rows, tables), failures])
        .groupBy(*_CHECK_KEY_COLUMNS)
        .agg(
            *alias_columns(
                rule_name=F.max("rule_name"),
                checked_rows=F.max("checked_rows"),
                failed_rows=total("failed_rows"),
            )
        )
    )


def compute_sync_lag(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Compute sync lag metrics per table and change month. A row is late if its lag exceeds one day."""

    def select_sync_timestamps(field: TableColumn) -> DataFrame:
        df = raw[field.table].select(
            "id", F.col(field.column).alias("changed_at"), "synced_at"
        )
        needs_deduplication = TableColumn(field.table, "id") in UNIQUE_KEYS
        return (df.distinct() if needs_deduplication else df).withColumn(
            "table_name", F.lit(field.table)
        )

    lag = elapsed("changed_at", "synced_at")
    return (
        union_all(map(select_sync_timestamps, CHANGE_TIMESTAMP_COLUMNS))
        .groupBy("table_name", month_start("changed_at").alias("change_month"))
        .agg(
            *alias_columns(
                row_count=F.count("*"),
                late_rows=F.count_if(lag >= _LATE_ARRIVAL_THRESHOLD),
                next_month_rows=F.count_if(
                    month_start("synced_at") > month_start("changed_at")
                ),
                max_lag_seconds=interval_seconds(F.max(lag)),
                last_synced_at=F.max("synced_at"),
            )
        )
    )


def find_unmapped_skus(
    raw: Mapping[str, DataFrame], catalog_products: DataFrame
) -> DataFrame:
    """Return SKUs sold in either system but missing from the catalog, with gross sales and the likely cause."""
    storefront = raw["store_order_lines"].select("sku", "quantity", "price")
    legacy = (
        exclude_deleted(raw["legacy_order_lines"])
        .select(
            *alias_columns(
                sku="item_code", quantity="quantity_ordered", price="price_1"
            )
        )
        .filter(~is_true(F.col("sku").isin(DISCOUNT_SKU, REWARD_CREDIT_SKU)))
    )
    sales_by_sku = (
        union_systems(storefront, legacy)
        .fillna("", subset=["sku"])
        .groupBy("source", "sku")
        .agg(
            *alias_columns(
                line_count=F.count("*"),
                gross_cents=total(cents("price") * F.col("quantity")),
            )
        )
    )
    listed_skus = broadcast_if_small(
        catalog_products.select(F.col("sku").alias("listed_sku"))
    )
    registered_skus = broadcast_if_small(
        raw["catalog_skus"].select(F.col("sku").alias("registered_sku"))
    )
    finding = (
        F.when(F.trim("sku") == "", "blank")
        .when(F.col("listed_sku").isNotNull(), "padded")
        .when(F.col("registered_sku").isNotNull(), "no_product")
        .otherwise("unknown")
    )
    return (
        sales_by_sku.join(listed_skus, F.col("sku") == F.col("listed_sku"), "left_anti")
        .join(listed_skus, F.trim("sku") == F.col("listed_sku"), "left")
        .join(registered_skus, F.col("sku") == F.col("registered_sku"), "left")
        .select(*sales_by_sku.columns, finding.alias("finding"))
    )
