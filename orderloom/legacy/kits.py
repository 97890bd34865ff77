"""Allocate each legacy kit's price from its head line to its components.

The legacy system records a kit as a priced head line (``kit_line`` 0) followed by unpriced components
(``kit_line`` 1, 2, ...), while the storefront prices the components directly. ``find_kits`` and
``allocate`` add intermediate columns without dropping or duplicating rows, so the allocation
needs no self-join. The remaining functions derive output tables from their results.

If multiple eligible heads share a line number, the highest ID breaks the tie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.catalog.products import BUNDLE, is_sellable_type
from orderloom.functions import ColumnOrName, built_once, is_true, named_struct
from orderloom.functions.dates import date_of
from orderloom.functions.money import FRACTIONAL_CENTS, coalesce_zero, prorate
from orderloom.legacy import codes
from orderloom.operators.groups import GroupStrategy, GroupAggregate

# Lines with the same order, kit and promotion are allocated together, even if the kit was bought twice.
_KIT_GROUP = ("order_id", "head_sku", "promo_id")


@built_once
def is_flagged_head() -> Column:
    """Return whether a line is flagged as a kit head, or null if ``component_status`` is null."""
    return F.col("component_status").isin(*codes.KIT_HEAD_FLAGS)


@built_once
def _kit_role_columns() -> dict[str, Column]:
    kit_line = F.col("kit_line")
    has_kit_position = (kit_line > 0) | ((kit_line == 0) & is_flagged_head())
    is_detailed_period = F.col("bonus_period") >= codes.FIRST_DETAILED_PERIOD
    in_kit = (F.col("skuable_type") == BUNDLE) | (is_detailed_period & has_kit_position)
    return {
        "in_kit": is_true(in_kit),
        "is_head": is_true(in_kit & (kit_line == 0)),
        "is_component": is_true(in_kit & (kit_line > 0)),
        "promo_id": F.coalesce("promo_id", F.lit("0")),
    }


@built_once
def _values_by_role() -> dict[str, Column]:
    def select_by_role(head_value: Column, component_col: str) -> Column:
        return F.when(F.col("is_head"), head_value).when(
            F.col("is_component"), F.col(component_col)
        )

    return {
        "suggested_cents": select_by_role(F.col("retail_cents"), "list_price_cents")
        * F.col("quantity_ordered"),
        "head_sku": select_by_role(
            F.when(is_sellable_type(), F.col("sku")), "nearest_head.sku"
        ),
        "head_line_id": select_by_role(
            F.col("order_line_id"), "nearest_head.order_line_id"
        ),
    }


def find_kits(lines: DataFrame, groups: GroupStrategy) -> DataFrame:
    """Flag and price kit heads and components, and link each component to the nearest preceding cataloged head.

    ``lines`` is the output of ``lines.join_orders``.
    """
    flagged = groups.prepare(lines).withColumns(_kit_role_columns())
    head = F.when(
        F.col("is_head") & is_sellable_type(),
        F.struct("order_line", "order_line_id", "sku"),
    )
    return groups.max_before(
        flagged, "order_id", "order_line", head, "nearest_head"
    ).withColumns(_values_by_role())


@built_once
def _zero_if_giveaway(amount: str) -> Column:
    return F.when(F.col("product_name").contains(codes.GIVEAWAY_NAME), 0).otherwise(
        F.col(amount)
    )


@built_once
def _kit_context() -> dict[str, GroupAggregate]:
    """Build aggregates for a group's component total and the heads exactly ``kit_line`` lines above and below a line.

    A head has ``kit_line`` 0, so it shares the key ``order_line - kit_line`` with the components after it, and
    ``order_line + kit_line`` with any that were entered before it.
    """
    position = F.col("order_line").cast("bigint")
    kit_line = F.col("kit_line")
    price_fields = {"line_id": "order_line_id", "suggested_cents": "suggested_cents"}
    detail_fields = {
        "line_id": "order_line_id",
        "name": "product_name",
        "price_cents": _zero_if_giveaway("retail_cents"),
        "quantity": F.when(F.col("is_refund"), F.col("quantity_returned")).otherwise(
            F.col("quantity_ordered")
        ),
        "total_cents": _zero_if_giveaway("suggested_cents"),
    }

    def find_head(
        line_key: ColumnOrName, condition: Column | bool = True, **fields: ColumnOrName
    ) -> GroupAggregate:
        return GroupAggregate(
            F.max(F.when(F.col("is_head") & condition, named_struct(**fields))),
            [*_KIT_GROUP, line_key],
        )

    return {
        "component_sum": GroupAggregate(
            F.sum(F.when(F.col("is_component"), coalesce_zero("suggested_cents"))),
            _KIT_GROUP,
        ),
        "head_below": find_head("line_below", **price_fields),
        "head_above": find_head(position - kit_line, **price_fields),
        "describing_head": find_head(
            position - kit_line, F.col("is_refund") | is_flagged_head(), **detail_fields
        ),
    }


@built_once
def _allocated_cents() -> Column:
    above = F.col("head_above")
    below = F.col("head_below")
    kit_price = F.when(above.isNotNull(), above["suggested_cents"]).otherwise(
        below["suggested_cents"]
    )
    bundle_price = F.when(F.col("skuable_type") == BUNDLE, F.col("suggested_cents"))
    is_self_contained = F.col("is_head") & F.col("sku").isin(
        *codes.SELF_CONTAINED_KIT_SKUS
    )
    return (
        F.when(is_self_contained, F.coalesce("component_sum", bundle_price))
        .when(F.col("head_sku") == codes.PLACEHOLDER_KIT_SKU, 0)
        .when(
            F.col("is_component"),
            prorate(kit_price, "suggested_cents", of="component_sum"),
        )
        .cast(FRACTIONAL_CENTS)
    )


@built_once
def _parent_kit() -> Column:
    """Return a component's parent kit if its head is ``kit_line`` lines above. Refund heads need not be flagged."""
    head = F.col("describing_head")
    is_refund = F.col("is_refund")
    is_plain_component = (
        F.col("is_component") & F.col("head_sku").isNotNull() & ~is_flagged_head()
    )
    kit = named_struct(
        kit_sku="head_sku",
        kit_name=head["name"],
        price_cents=head["price_cents"],
        quantity=head["quantity"],
        total_cents=head["total_cents"],
        bundle_line_id=head["line_id"],
        sale_order_id=F.when(is_refund, F.col("original_order")).otherwise(
            F.col("order_id")
        ),
        component_line_id="order_line_id",
    )
    return F.when(is_plain_component & head.isNotNull(), kit)


def allocate(lines: DataFrame, groups: GroupStrategy) -> DataFrame:
    """Allocate each head's price to its components in proportion to their list prices.

    Adds the ``find_kits`` columns plus ``is_allocated``, ``allocated_cents`` and the ``kit`` struct.
    A component with no head at the expected offset is unmatched: it counts toward its group's total,
    reducing the other shares, but receives no allocation.
    """
    has_head = F.col("head_above").isNotNull() | F.col("head_below").isNotNull()
    line_below = F.col("order_line").cast("bigint") + F.col("kit_line")
    flagged = groups.prepare(find_kits(lines, groups)).withColumn(
        "line_below", line_below
    )
    return (
        groups.attach(flagged, **_kit_context())
        .drop("line_below")
        .withColumns(
            {
                "is_allocated": F.col("head_sku").isNotNull() & has_head,
                "allocated_cents": _allocated_cents(),
                "kit": _parent_kit(),
            }
        )
    )


def filter_kit_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that ``find_kits`` flagged as part of a kit."""
    return lines.filter("in_kit").select(
        "order_line_id",
        "order_id",
        "is_refund",
        "order_line",
        "kit_line",
        "sku",
        "skuable_type",
        "product_name",
        "component_status",
        "promo_id",
        "quantity_ordered",
        "quantity_returned",
        "retail_cents",
        "list_price_cents",
        "suggested_cents",
        "head_sku",
        "head_line_id",
    )


def build_allocation_table(lines: DataFrame, *extra_id_cols: str) -> DataFrame:
    """Return the heads and matched components from ``allocate``, with the inputs to each allocated amount.

    ``extra_id_cols`` are placed after the line and order IDs.
    """
    is_component = F.col("is_component")
    return lines.filter("is_allocated").select(
        "order_line_id",
        "order_id",
        *extra_id_cols,
        "order_line",
        "kit_line",
        "sku",
        "head_sku",
        "skuable_type",
        "product_name",
        "component_status",
        "promo_id",
        "quantity_ordered",
        _zero_if_giveaway("retail_cents").alias("retail_cents"),
        "list_price_cents",
        _zero_if_giveaway("suggested_cents").alias("line_price_cents"),
        F.when(is_component, F.col("component_sum")).alias("kit_sum_cents"),
        F.when(
            is_component, prorate(F.lit(1), "suggested_cents", of="component_sum")
        ).alias("share"),
        "allocated_cents",
        F.col("order_member_status").alias("member_status"),
        date_of("entered_at").alias("entry_date"),
    )


def build_kit_properties(lines: DataFrame) -> DataFrame:
    """Return the components from ``allocate`` that have a parent kit, with the kit as a single-struct array."""
    return lines.filter(F.col("kit").isNotNull()).select(
        "order_line_id",
        "order_id",
        "is_refund",
        "list_price_cents",
        "allocated_cents",
        F.array("kit").alias("bundle_properties"),
    )
