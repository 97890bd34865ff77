"""Reports on product sales, bundle sales and SKUs that are frequently bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.catalog.products import PRODUCT
from orderloom.functions import alias_columns
from orderloom.functions.dates import month_label
from orderloom.functions.money import FRACTIONAL_CENTS_SUM, total
from orderloom.operators.cooccurrence import find_frequent_pairs
from orderloom.operators.frames import union_all
from orderloom.operators.joins import skew_join
from orderloom.sources.scratch import materialize
from orderloom.systems import ORDER_KEY


def net_sales(
    order_lines: DataFrame, refunded_lines: DataFrame, orders: DataFrame
) -> DataFrame:
    """Aggregate units and revenue for the given orders per bonus period and SKU.

    Refunds are attributed to their order's period. Sales and refunds are unioned rather than joined, so multiple
    refunds of a line do not duplicate its sale.
    """
    sales = order_lines.select(
        *ORDER_KEY,
        "sku",
        *alias_columns(units_sold="quantity_ordered", sales_cents="pre_tax_cents"),
    )
    refunds = refunded_lines.select(
        *ORDER_KEY,
        "sku",
        *alias_columns(
            units_refunded="refund_quantity", refunded_cents="pre_tax_refund_cents"
        ),
    )
    return (
        skew_join(
            union_all([sales, refunds]),
            orders.select(*ORDER_KEY, "bonus_period"),
            ORDER_KEY,
            "inner",
        )
        .filter(F.col("bonus_period").isNotNull() & F.col("sku").isNotNull())
        .groupBy("bonus_period", "sku")
        .agg(
            *alias_columns(
                units_sold=total("units_sold"),
                units_refunded=total("units_refunded"),
                sales_cents=total("sales_cents").cast(FRACTIONAL_CENTS_SUM),
                refunded_cents=total("refunded_cents").cast(FRACTIONAL_CENTS_SUM),
                net_cents=(total("sales_cents") - total("refunded_cents")).cast(
                    FRACTIONAL_CENTS_SUM
                ),
            )
        )
    )


def best_sellers(
    sales: DataFrame, catalog_products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` products in ``net_sales`` per bonus period and category, with their category share.

    Each window partition holds at most one row per catalog product.
    """
    products = catalog_products.filter(F.col("skuable_type") == PRODUCT).select(
        "sku",
        "title",
        F.coalesce("category_name", F.lit("unknown")).alias("category_name"),
    )
    category_window = Window.partitionBy("bonus_period", "category_name")
    category_cents = F.sum("net_cents").over(category_window)
    return (
        sales.join(products, "sku")
        .select(
            "bonus_period",
            "category_name",
            F.row_number()
            .over(category_window.orderBy(F.desc("net_cents"), "sku"))
            .alias("sales_rank"),
            "sku",
            "title",
            "net_cents",
            F.try_divide(F.col("net_cents").cast("double"), category_cents).alias(
                "category_share"
            ),
        )
        .filter(F.col("sales_rank") <= top_n)
    )


def bundle_sales(purchases: DataFrame, bundle_variants: DataFrame) -> DataFrame:
    """Aggregate bundle purchases per source, month and bundle type, matching on SKU and falling back to title.

    SKUs and titles are not unique across bundles, so each lookup is deduplicated to one type per join key.
    """

    def build_type_lookup(column: str, join_key: str, type_alias: str) -> DataFrame:
        return bundle_variants.groupBy(F.col(column).alias(join_key)).agg(
            F.max("bundle_type").alias(type_alias)
        )

    order_month = month_label("created_at").alias("order_month")
    monthly_totals = purchases.groupBy(
        "source", order_month, "bundle_sku", "bundle_name"
    ).agg(
        *alias_columns(
            purchase_count=F.count("*"),
            units=F.sum("quantity_ordered"),
            pre_tax_cents=F.sum("pre_tax_cents"),
        )
    )
    by_sku = F.col("type_by_sku")
    by_title = F.col("type_by_title")
    return (
        monthly_totals.join(
            build_type_lookup("sku", "bundle_sku", "type_by_sku"), "bundle_sku", "left"
        )
        .join(
            build_type_lookup("product_title", "bundle_name", "type_by_title"),
            "bundle_name",
            "left",
        )
        .groupBy(
            "source",
            "order_month",
            *alias_columns(
                bundle_type=F.coalesce(by_sku, by_title, F.lit("none")),
                matched_by=F.when(by_sku.isNotNull(), "sku")
                .when(by_title.isNotNull(), "title")
                .otherwise("none"),
            ),
        )
        .agg(
            *(
                total(name).alias(name)
                for name in ("purchase_count", "units", "pre_tax_cents")
            )
        )
    )


def sku_affinity(purchases: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return SKU pairs that co-occur in at least ``min_orders`` orders, with their confidence and lift."""
    basket_items = materialize(
        purchases.select(*alias_columns(basket="order_id", item="sku")).distinct(),
        "baskets",
    )
    basket_count = basket_items.agg(F.count_distinct("basket")).scalar()
    confidence = F.col("baskets") / F.col("baskets_a")
    return find_frequent_pairs(basket_items, min_orders).select(
        *alias_columns(
            sku_a="item_a",
            sku_b="item_b",
            pair_orders="baskets",
            orders_a="baskets_a",
            orders_b="baskets_b",
            confidence=confidence,
            lift=confidence * basket_count / F.col("baskets_b"),
        )
    )
