"""Streaming jobs on orders and order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.catalog.products import BUNDLE, list_products
from orderloom.functions import alias_columns
from orderloom.functions.dates import date_of
from orderloom.functions.money import cents, total
from orderloom.legacy.orders import (
    financial_status,
    is_refund,
    is_active_refund,
    sale_number,
)
from orderloom.operators.joins import broadcast_if_small
from orderloom.sources.raw import exclude_deleted
from orderloom.sources.tables import TotalsTable
from orderloom.streaming.job import StreamJob


class LegacyRefundRollup(StreamJob):
    """Maintains each legacy sale's net amount and financial status.

    Sales and refunds are aggregated by sale number. A refund that arrives before its sale is held in the
    aggregation state with no timeout, and no row is emitted until the sale arrives.
    """

    name = "legacy_refund_rollup"
    sources = ("legacy_orders",)
    keys = ("order_id",)

    def changes(self, legacy_orders: DataFrame) -> DataFrame:
        amount = cents("total_invoice")
        net_cents = F.col("invoice_cents") - F.col("refund_cents")
        return (
            exclude_deleted(legacy_orders)
            .filter(~is_refund() | is_active_refund())
            .groupBy(sale_number().alias("order_id"))
            .agg(
                *alias_columns(
                    has_sale=F.bool_or(~is_refund()),
                    invoice_cents=F.max(F.when(~is_refund(), amount)),
                    refund_count=F.count_if(is_refund()),
                    refund_cents=total(F.when(is_refund(), amount)),
                )
            )
            .filter("has_sale")
            .drop("has_sale")
            .withColumn("net_cents", net_cents)
            .withColumn(
                "financial_status",
                financial_status(F.col("refund_count") > 0, net_cents),
            )
        )


class CategorySales(StreamJob):
    """Aggregates storefront sales by arrival date and catalog category.

    The individual lines, enriched with their category, are appended to the side table ``lines``.
    """

    name = "category_sales"
    sources = ("store_order_lines",)
    keys = ("arrival_date", "category")
    output_mode = "append"
    table_type = TotalsTable

    def __init__(
        self, spark: SparkSession, target: str, catalog_skus: DataFrame
    ) -> None:
        super().__init__(spark, target)
        category = F.when(F.col("skuable_type") == BUNDLE, BUNDLE).otherwise(
            F.col("category_name")
        )
        self.categories = list_products(catalog_skus).select(
            "sku", F.coalesce(category, F.lit("unknown")).alias("category")
        )

    def changes(self, lines: DataFrame) -> DataFrame:
        return lines.join(broadcast_if_small(self.categories), "sku", "left").fillna(
            {"category": "unmapped"}
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        metrics = alias_columns(
            line_count=F.count("*"),
            units=total("quantity"),
            pre_tax_cents=total(cents("pre_tax_price")),
        )
        lines = self.append("lines", batch_df, batch_id)
        self.table.write(
            lines.groupBy(date_of("synced_at").alias("arrival_date"), "category").agg(
                *metrics
            ),
            batch_id,
        )
