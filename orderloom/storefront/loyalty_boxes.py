"""Allocate the price of each loyalty (subscription) box to its contents.

The storefront sells a box as one priced line and adds its contents as fully discounted lines. The only
link between them is the box's SKU in the discount title.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import built_once, is_true, named_struct
from orderloom.functions.money import (
    FRACTIONAL_CENTS,
    coalesce_zero,
    prorate,
    round_to_integer,
)
from orderloom.operators.groups import GroupStrategy, GroupLookup, GroupAggregate

# Only the first two boxes linked to a line contribute to its price.
_MAX_CHARGED_BOXES = 2


@built_once
def _box_struct() -> Column:
    return named_struct(
        box_line_id="order_line_id",
        sku="sku",
        title="product_name",
        quantity="quantity_ordered",
        price_dollars=round_to_integer("price"),
        subtotal_dollars=round_to_integer(F.col("price") * F.col("quantity_ordered")),
        total_dollars=round_to_integer("pre_tax_price"),
    )


def find_boxes(lines: DataFrame, strategy: GroupStrategy) -> DataFrame:
    """Add ``boxes``: the same-order box lines referenced by each line's discounts, priced in whole dollars.

    Expects the output of ``discounts.with_discount_applications``. ``first_boxes`` holds only the first two
    boxes per SKU, which include the charged ones. Pricing uses only that array, so it stays cheap even if an
    order repeats a box thousands of times; Spark computes the full array only for jobs that return it.
    """
    box_lookup = GroupLookup(
        key="order_id",
        row_id="order_line_id",
        label=F.when(F.col("is_box"), F.col("sku")),
        value=_box_struct(),
        wanted=F.col("box_skus"),
        first=_MAX_CHARGED_BOXES,
    )
    return strategy.collect_wanted(
        strategy.prepare(lines), box_lookup, every="boxes", leading="first_boxes"
    )


def _box_cents(field: str) -> Column:
    """Sum ``field`` over the charged boxes in cents. A null first value gives null; a null second counts as zero."""
    dollars = F.col("first_boxes")[field]
    return (F.get(dollars, 0) + coalesce_zero(F.get(dollars, 1))) * 100


@built_once
def _box_price() -> Column:
    price = F.col("line_price_cents")
    total = F.col("contents_cents")
    box_subtotal = _box_cents("subtotal_dollars")
    discount = F.when(total == 0, price).otherwise(
        prorate(total - box_subtotal, price, of=total)
    )
    return named_struct(
        bundle_line_id=F.get("first_boxes.box_line_id", 0),
        line_price_cents=price,
        share=coalesce_zero(F.try_divide(price, total)),
        subtotal_cents=prorate(box_subtotal, price, of=total),
        pre_tax_cents=prorate(_box_cents("total_dollars"), price, of=total),
        bundle_discount_cents=discount.cast(FRACTIONAL_CENTS),
    )


def allocate_box_prices(lines: DataFrame, strategy: GroupStrategy) -> DataFrame:
    """Add the ``box_price`` struct: each line's share of its boxes' price, prorated by line price.

    Expects the output of ``find_boxes``. ``is_content`` is false and ``box_price`` is null for lines that are not
    in a box or whose own properties assign them to a bundle. Prices are allocated across the lines of an order
    that have the same boxes.
    """
    flagged = lines.withColumn(
        "is_content",
        F.col("first_boxes").isNotNull() & ~is_true(F.size("properties") > 0),
    )
    box_key = F.when(F.col("is_content"), F.array_distinct("first_boxes.sku"))
    totals = strategy.attach(
        flagged,
        contents_cents=GroupAggregate(F.sum("line_price_cents"), ["order_id", box_key]),
    )
    return totals.withColumn("box_price", F.when(F.col("is_content"), _box_price()))


def box_links(lines: DataFrame) -> DataFrame:
    """Select the line-to-box mapping from the output of ``find_boxes``, excluding lines with no box."""
    return lines.filter(F.col("boxes").isNotNull()).select(
        "order_line_id", "order_id", "boxes"
    )


def allocation_table(lines: DataFrame) -> DataFrame:
    """Select the share and allocated amounts of each box content line from ``allocate_box_prices``."""
    return lines.filter("is_content").select("order_line_id", "order_id", "box_price.*")
