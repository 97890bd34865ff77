"""Legacy order headers. A refund is a separate order that references the original sale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import ColumnOrName, built_once, is_true, alias_columns
from orderloom.functions.dates import combine_date_and_time, parse_period
from orderloom.functions.money import cents, coalesce_zero
from orderloom.legacy import codes
from orderloom.operators.joins import skew_join, shuffle_unless_small
from orderloom.sources.raw import exclude_deleted

_STREET_FIELDS = ("name", "address_1", "address_2", "city", "state", "zip")
SHIP_TO_FIELDS = (*_STREET_FIELDS, "country", "phone")

# Aliases for a refund order's amount columns when it is joined to its sale.
_REFUNDED_AMOUNTS = {
    "subtotal_refund_cents": "retail_cents",
    "discount_refund_cents": "discount_cents",
    "sales_tax_refund_cents": "sales_tax_cents",
    "shipping_refund_cents": "shipping_cents",
    "pv_refund_cents": "pv_cents",
    "refund_cents": "invoice_cents",
}


@built_once
def is_refund() -> Column:
    """Return whether a header is a refund. A null source yields null, so the order is neither a refund nor a sale."""
    return F.col("order_source") == codes.SOURCE_REFUND


def is_active_refund() -> Column:
    """Return whether a header is a refund that counts against its sale: its status is neither null nor cancelled."""
    return is_refund() & (F.col("order_status") != codes.STATUS_CANCELLED)


def sale_number() -> Column:
    """Return a raw header's sale number: ``original_order`` for refunds, otherwise ``order_number``."""
    return F.when(is_refund(), F.col("original_order")).otherwise(F.col("order_number"))


def financial_status(has_refund: Column, net_cents: Column) -> Column:
    """Derive a sale's storefront financial status from its refunds. Over-refunded sales stay ``paid``."""
    return (
        F.when(has_refund & (net_cents == 0), "refunded")
        .when(has_refund & (net_cents > 0), "partially_refunded")
        .otherwise("paid")
    )


@built_once
def _staged_columns() -> tuple[ColumnOrName, ...]:
    return (
        F.col("order_number").alias("order_id"),
        "member_id",
        "original_order",
        "order_source",
        "order_status",
        "order_type",
        parse_period("bonus_period").alias("bonus_period"),
        combine_date_and_time("entry_date", "entry_time").alias("entered_at"),
        combine_date_and_time("post_date", "post_time").alias("posted_at"),
        F.col("last_update_time").alias("updated_at"),
        *(cents(price).alias(name) for name, price in codes.PRICE_COLUMNS.items()),
        cents("discount_amount").alias("discount_cents"),
        cents("sales_tax").alias("sales_tax_cents"),
        cents("freight_amount").alias("shipping_cents"),
        cents("total_invoice").alias("invoice_cents"),
        "member_status",
        "member_rank",
        "discount_percent",
        "country_code",
        "currency_code",
        "language_code",
        "email_address",
        *(
            F.col(f"ship_to.{field}").alias(f"ship_to_{field}")
            for field in SHIP_TO_FIELDS
        ),
    )


def stage_orders(legacy_orders: DataFrame) -> DataFrame:
    """Return non-deleted headers with amounts in cents and parsed dates. Malformed periods and times become null."""
    return exclude_deleted(legacy_orders).select(*_staged_columns())


def _refunds_by_sale(refunds: DataFrame) -> DataFrame:
    return refunds.select(
        *alias_columns(
            refund_order_id="order_id",
            order_id="original_order",
            refunded_at="entered_at",
            processed_at="posted_at",
            refund_bonus_period="bonus_period",
            refund_order_status="order_status",
            **_REFUNDED_AMOUNTS,
        )
    )


def join_sales_with_refunds(orders: DataFrame) -> DataFrame:
    """Join staged sales to their refund orders. A sale with no refunds gets one row with zero refund amounts."""
    sales = orders.filter(~is_refund()).select(
        "order_id",
        "member_id",
        "order_source",
        "order_status",
        "bonus_period",
        "entered_at",
        "invoice_cents",
    )
    refunds = _refunds_by_sale(orders.filter(is_refund())).drop("pv_refund_cents")
    # Spark cannot split skewed partitions on an outer join's nullable side, so heavily refunded sales need an inner join.
    refunded = sales.join(refunds, "order_id")
    never_refunded = sales.join(
        refunds.select("order_id").distinct(), "order_id", "left_anti"
    )
    pairs = refunded.unionByName(never_refunded, allowMissingColumns=True)
    return pairs.fillna(
        0, subset=[name for name in _REFUNDED_AMOUNTS if name in refunds.columns]
    )


def is_paid_refund() -> Column:
    """Return whether a staged order is a refund that was paid out."""
    return is_refund() & ~F.col("order_status").isin(
        codes.STATUS_UNFULFILLED, codes.STATUS_CANCELLED
    )


def get_paid_refunds(orders: DataFrame) -> DataFrame:
    """Return the paid refunds that match a staged sale, with ``order_id`` set to that sale's ID."""
    refunds = _refunds_by_sale(orders.filter(is_paid_refund()))
    return skew_join(
        refunds,
        shuffle_unless_small(orders.filter(~is_refund())),
        "order_id",
        "left_semi",
    ).select(
        "refund_order_id",
        "order_id",
        "refunded_at",
        "processed_at",
        F.col("refund_bonus_period").alias("bonus_period"),
        coalesce_zero("refund_cents").alias("refund_cents"),
    )


def _sales_with_refund_totals(orders: DataFrame) -> DataFrame:
    refund_totals = (
        _refunds_by_sale(orders.filter(is_active_refund()))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("refund_count"),
            *(F.sum(name).alias(name) for name in _REFUNDED_AMOUNTS),
        )
    )
    sales = orders.filter(~is_refund()).join(refund_totals, "order_id", "left")
    return sales.fillna(0, subset=["refund_count", *_REFUNDED_AMOUNTS])


@built_once
def _conformed_columns() -> tuple[ColumnOrName, ...]:
    has_refund = F.col("refund_count") > 0
    net_cents = F.col("invoice_cents") - F.col("refund_cents")
    source_if_unrefunded = F.when(~has_refund, F.col("order_source"))
    order_tags = (
        F.when(
            source_if_unrefunded == codes.SOURCE_SUBSCRIPTION,
            F.lit(["Subscription_Order"]),
        )
        .when(
            source_if_unrefunded == codes.SOURCE_ENROLLMENT, F.lit(["Enrollment_Order"])
        )
        .otherwise(F.array())
    )
    fulfillment_status = (
        F.when(F.col("order_status") == codes.STATUS_UNFULFILLED, "unfulfilled")
        .when(F.col("order_status") == codes.STATUS_CANCELLED, "cancelled")
        .otherwise("fulfilled")
    )
    return (
        "order_id",
        "member_id",
        "member_status",
        "bonus_period",
        F.col("entered_at").alias("created_at"),
        F.col("posted_at").alias("processed_at"),
        "updated_at",
        financial_status(has_refund, net_cents).alias("financial_status"),
        fulfillment_status.alias("fulfillment_status"),
        order_tags.alias("order_tags"),
        is_true(source_if_unrefunded == codes.SOURCE_POP_UP).alias("redeemed_pop_up"),
        F.col("retail_cents").alias("subtotal_cents"),
        "sales_tax_cents",
        "discount_cents",
        "shipping_cents",
        "invoice_cents",
        *_REFUNDED_AMOUNTS,
        net_cents.alias("net_cents"),
        *(f"ship_to_{field}" for field in _STREET_FIELDS),
    )


def conform_sales(orders: DataFrame) -> DataFrame:
    """Return one row per staged sale, net of refunds, with storefront statuses and tags.

    Subscription and enrollment tags and the pop-up flag are cleared for sales with an active refund.
    """
    return _sales_with_refund_totals(orders).select(*_conformed_columns())


def compute_net_volumes(orders: DataFrame) -> DataFrame:
    """Compute ``net_pv_cents``, each staged sale's qualifying volume net of refunds."""
    net_pv_cents = coalesce_zero("pv_cents") - F.col("pv_refund_cents")
    return _sales_with_refund_totals(orders).select(
        "order_id", net_pv_cents.alias("net_pv_cents")
    )
