"""Sales tax liability per state: collected tax counts in the sale month, refunded tax in the refund month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions import alias_columns
from orderloom.functions.dates import to_local_time, month_label
from orderloom.functions.money import sum_as_cents, coalesce_zero, total
from orderloom.legacy.orders import is_paid_refund
from orderloom.operators.frames import union_all
from orderloom.operators.joins import skew_join
from orderloom.systems import ORDER_KEY, union_systems


def refunded_tax(store_refunds: DataFrame, legacy_orders: DataFrame) -> DataFrame:
    """Return the tax and local timestamp of every storefront refund (paid or not) and every paid legacy refund."""
    storefront_tax = sum_as_cents("line_refunds.total_tax") - sum_as_cents(
        "adjustments.tax_amount"
    )
    return union_systems(
        store_refunds.select(
            "order_id",
            *alias_columns(
                taxed_at=to_local_time("created_at"), refunded_cents=storefront_tax
            ),
        ),
        legacy_orders.filter(is_paid_refund()).select(
            *alias_columns(
                order_id="original_order",
                taxed_at="entered_at",
                refunded_cents=coalesce_zero("sales_tax_cents"),
            )
        ),
    )


def tax_by_state(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Aggregate the given orders' collected tax and their ``refunded_tax`` by ship-to state and month."""
    sales = orders.select(
        *ORDER_KEY,
        *alias_columns(
            state=F.coalesce("ship_to_state", F.lit("unknown")),
            taxed_at="created_at",
            collected_cents=coalesce_zero("sales_tax_cents")
            + coalesce_zero("shipping_tax_cents"),
        ),
    )
    refunds_with_state = skew_join(
        refunds, sales.select(*ORDER_KEY, "state"), ORDER_KEY, "inner"
    )
    metrics = alias_columns(
        order_count=F.count("collected_cents"),
        refund_count=F.count("refunded_cents"),
        collected_cents=total("collected_cents"),
        refunded_cents=total("refunded_cents"),
        net_cents=total("collected_cents") - total("refunded_cents"),
    )
    return (
        union_all([sales, refunds_with_state])
        .groupBy("state", month_label("taxed_at").alias("tax_month"))
        .agg(*metrics)
    )
