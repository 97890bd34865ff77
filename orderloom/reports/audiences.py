"""Approximate distinct buyer counts, using fixed-size sketches that can be merged across partitions and months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions import alias_columns
from orderloom.functions.dates import month_start
from orderloom.operators.joins import broadcast_if_small, skew_join
from orderloom.sources.scratch import materialize

# Sketches of 2 ** 14 entries have a standard error of 0.8%.
_SKETCH_BITS = 14

_TRAILING_MONTHS = {"buyers": 1, "buyers_3m": 3, "buyers_12m": 12}


def monthly_buyer_sketches(headers: DataFrame) -> DataFrame:
    """Return the order count and a HyperLogLog sketch of customer IDs per UTC month, excluding null customers."""
    return (
        headers.filter(F.col("customer_id").isNotNull())
        .groupBy(month_start("created_at").alias("order_month"))
        .agg(
            *alias_columns(
                order_count=F.count("*"),
                sketch=F.hll_sketch_agg("customer_id", _SKETCH_BITS),
            )
        )
    )


def trailing_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers for each month and its trailing windows, using only ``monthly_buyer_sketches``."""
    month_offset = F.col("age")

    def estimate_buyers(months: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg(F.when(month_offset < months, F.col("sketch")))
        )

    return (
        sketches.withColumn(
            "age", F.explode(F.lit(list(range(max(_TRAILING_MONTHS.values())))))
        )
        .groupBy(F.add_months("order_month", month_offset).alias("order_month"))
        .agg(
            F.max(F.when(month_offset == 0, F.col("order_count"))).alias("order_count"),
            *(
                estimate_buyers(months).alias(name)
                for name, months in _TRAILING_MONTHS.items()
            ),
        )
        .filter(F.col("order_count").isNotNull())
    )


def category_buyer_sketches(
    lines: DataFrame, headers: DataFrame, catalog_products: DataFrame
) -> DataFrame:
    """Build a theta sketch of each category's buyers. Theta sketches also support set intersection."""
    categories = broadcast_if_small(
        catalog_products.select("sku", "category_name").dropna()
    )
    order_categories = skew_join(lines, categories, "sku", "inner").select(
        "order_id", "category_name"
    )
    return (
        skew_join(
            order_categories,
            headers.select("order_id", "customer_id").dropna(),
            "order_id",
            "inner",
        )
        .groupBy(F.col("category_name").alias("category"))
        .agg(F.theta_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch"))
    )


def category_overlaps(sketches: DataFrame) -> DataFrame:
    """Estimate the number of shared buyers for each pair of categories in ``category_buyer_sketches``.

    The self-join reads one sketch per catalog category, regardless of the number of customers.
    """
    position = F.row_number().over(Window.orderBy("category"))
    indexed_sketches = materialize(
        sketches.select(position.alias("position"), "category", "sketch"), "sketches"
    )
    preceding_positions = F.explode(F.sequence(F.lit(1), F.col("position") - 1))
    sketches_b = indexed_sketches.filter("position > 1").select(
        *alias_columns(
            position=preceding_positions, category_b="category", sketch_b="sketch"
        )
    )
    return sketches_b.join(indexed_sketches, "position").select(
        *alias_columns(
            category_a="category",
            category_b="category_b",
            buyers_a=F.theta_sketch_estimate("sketch"),
            buyers_b=F.theta_sketch_estimate("sketch_b"),
            shared_buyers=F.theta_sketch_estimate(
                F.theta_intersection("sketch", "sketch_b")
            ),
        )
    )
