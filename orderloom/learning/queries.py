"""ML jobs over a source directory. ``cutoff`` is a UTC date; only earlier orders are used for training."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import timestamp_literal
from orderloom.learning import demand, recommendations, refund_risk, segments
from orderloom.plans.views import Views
from orderloom.sources import scratch


def _ordered_before(cutoff: date) -> Column:
    return F.col("created_at") < timestamp_literal(cutoff)


def refund_risk_model(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    cutoff: date = date(2024, 7, 1),
) -> DataFrame:
    """Train the refund risk model, save it to ``<target>/refund_risk``, and score orders on or after the cutoff."""
    views = Views.read(spark, source_dir)
    features = refund_risk.build_checkout_features(
        views.real_order_headers, views.storefront_lines
    )
    orders = scratch.materialize(
        refund_risk.with_refund_label(features, views.raw["store_refunds"]), "examples"
    )
    model = refund_risk.train(orders.filter(_ordered_before(cutoff)))
    model.write().overwrite().save(
        f"{target or scratch.new_folder(spark, 'models')}/refund_risk"
    )
    return refund_risk.score(model, orders.filter(~_ordered_before(cutoff))).select(
        "order_id", "refunded", "risk"
    )


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster storefront customers into five segments by recency, frequency and monetary value (RFM)."""
    views = Views.read(spark, source_dir)
    return segments.assign_segments(
        segments.build_rfm_profiles(views.real_order_headers, views.storefront_lines)
    )


def product_recommendations(
    spark: SparkSession, source_dir: str, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """Recommend ten SKUs each storefront customer has not bought, based on similar customers' purchases."""
    return recommendations.recommend(
        Views.read(spark, source_dir).sku_purchases.filter(_ordered_before(cutoff))
    )


def sku_demand_forecast(
    spark: SparkSession, source_dir: str, cutoff: date = date(2024, 9, 2)
) -> DataFrame:
    """Return forecast and actual storefront demand per SKU for the eight weeks starting at the cutoff."""
    return demand.forecast(
        Views.read(spark, source_dir).sku_purchases, first_week=cutoff
    )
