"""Match order-level discount applications to the line-level allocations that reference them.

Both are small nested arrays, so they are matched with array functions instead of being exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import built_once, alias_columns, named_struct
from orderloom.functions.money import sum_as_cents
from orderloom.operators.joins import skew_join

# Field values that identify a bundle discount, which prices several selected lines together.
_BUNDLE_DISCOUNT = {
    "target_selection": "explicit",
    "target_type": "line_item",
    "allocation_method": "across",
}


def _is_bundle_discount(application: Column) -> Column:
    settings = F.array(*(application[field] for field in _BUNDLE_DISCOUNT))
    return settings == F.lit(list(_BUNDLE_DISCOUNT.values()))


def _parse_box_discount(application: Column) -> Column:
    """An application's index with the sku that its title names, as in ``Monthly Box - 3004``."""
    title_parts = F.array_remove(F.split(application["title"], "-"), "")
    return named_struct(
        index=application["application_index"], sku=F.ltrim(F.get(title_parts, 1))
    )


@built_once
def _order_discount_columns() -> list[Column]:
    return alias_columns(
        order_id="id",
        bundle_indexes=F.filter("discount_applications", _is_bundle_discount)[
            "application_index"
        ],
        box_offers=F.transform("discount_applications", _parse_box_discount),
    )


@built_once
def _line_discount_columns() -> dict[str, Column]:
    allocations = F.col("discount_allocations")
    offers = F.col("box_offers")

    def is_bundle_allocation(allocation: Column) -> Column:
        return F.array_contains("bundle_indexes", allocation["application_index"])

    def applies_to_line(offer: Column) -> Column:
        return offer["sku"].isNotNull() & F.array_contains(
            allocations["application_index"], offer["index"]
        )

    bundle_allocations = F.filter(allocations, is_bundle_allocation)
    return {
        "bundle_allocations": bundle_allocations,
        "allocated_cents": sum_as_cents(bundle_allocations["amount"]),
        "box_skus": F.filter(offers, applies_to_line)["sku"],
        "is_box": F.array_contains(offers["sku"], F.col("sku")),
    }


def with_discount_applications(lines: DataFrame, store_orders: DataFrame) -> DataFrame:
    """Enrich lines with columns derived from their order's discount applications, including deleted orders.

    ``bundle_allocations`` holds the line's bundle discount allocations and ``allocated_cents`` is their sum.
    ``box_skus`` lists the box SKUs referenced by the line's discounts, and ``is_box`` indicates whether any
    discount on the order references the line's own SKU.
    """
    order_discounts = store_orders.filter(F.size("discount_applications") > 0).select(
        *_order_discount_columns()
    )
    enriched_lines = skew_join(lines, order_discounts, "order_id").withColumns(
        _line_discount_columns()
    )
    return enriched_lines.drop("bundle_indexes", "box_offers", "discount_allocations")


def bundle_discounts(lines: DataFrame) -> DataFrame:
    """Return one row per line and bundle discount from the output of ``with_discount_applications``.

    ``bundle_discount_cents`` is null if all matching allocation amounts are null.
    """
    allocations = F.col("bundle_allocations")

    def is_match_with_amount(allocation: Column) -> Column:
        index_matches = allocation["application_index"] == F.col("application_index")
        return index_matches & allocation["amount"].isNotNull()

    amounts = F.filter(allocations, is_match_with_amount)["amount"]
    return lines.withColumn(
        "application_index",
        F.explode(F.array_distinct(allocations["application_index"])),
    ).select(
        "order_line_id",
        "application_index",
        "order_id",
        F.when(F.size(amounts) > 0, sum_as_cents(amounts)).alias(
            "bundle_discount_cents"
        ),
    )
