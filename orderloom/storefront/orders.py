"""Storefront orders, with all totals recomputed from child records.

Each ``with_*`` step adds columns to the order headers. Child tables are aggregated to one row per order
before joining, which prevents join fan-out and lets Spark skip scanning any child table whose columns
are unused. For jobs that use every column, ``conform_orders`` can aggregate all child tables together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import built_once, is_true, alias_columns, named_struct
from orderloom.functions.dates import to_local_time, month_start
from orderloom.functions.money import cents, sum_as_cents, parse_cents
from orderloom.operators.frames import elements, union_all
from orderloom.operators.joins import (
    broadcast_if_small,
    skew_join,
    shuffle_unless_small,
)
from orderloom.sources.raw import exclude_deleted
from orderloom.storefront import order_notes, payments

AMOUNT_COLUMNS = (
    "subtotal_cents",
    "sales_tax_cents",
    "shipping_cents",
    "shipping_tax_cents",
    "discount_cents",
    "invoice_cents",
    "refund_cents",
    "net_cents",
)
REFUND_COLUMNS = (
    "subtotal_refund_cents",
    "sales_tax_refund_cents",
    "shipping_refund_cents",
    "shipping_tax_refund_cents",
    "adjustment_cents",
    "adjustment_tax_cents",
)
LABEL_COLUMNS = ("order_tags", "redeemed_pop_up", "member_status", "pv_cents")
_SUMMARY_COLUMNS = (
    "source",
    "order_id",
    "order_number",
    "customer_id",
    "member_id",
    "bonus_period",
    "created_at",
    "processed_at",
    "updated_at",
    "cancelled_at",
    "financial_status",
    "fulfillment_status",
    *AMOUNT_COLUMNS,
    "subtotal_refund_cents",
    "sales_tax_refund_cents",
    "shipping_refund_cents",
    *LABEL_COLUMNS,
    "party_id",
    "host_id",
    "legacy_reference",
    "ship_to_state",
    "bill_to_state",
    "test",
    "discount_refund_cents",
)

# Order type tags, and the tag that marks a party reward redemption.
_ORDER_TYPE_TAGS = (
    "Enrollment Order",
    "Subscription First Order",
    "Subscription Recurring Order",
)
_POP_UP_TAG = "Pop-Up Code"

# Metafield values that record the buyer's status at the time of purchase.
_BUYER_STATUSES = {
    "Affiliate Order": "A",
    "Consumer Order": "C",
    "Distributor Order": "D",
}
_VOLUME_KEY = "pv_qualifying_amount"

_SHIPPING_ADJUSTMENT = "shipping_refund"

_TIME_COLUMNS = ("created_at", "processed_at", "updated_at", "cancelled_at")
_ADDRESS_PREFIXES = {"shipping_address": "ship_to", "billing_address": "bill_to"}
_ADDRESS_FIELDS = (
    "first_name",
    "last_name",
    "name",
    "address_1",
    "address_2",
    "city",
    "province_code",
    "zip",
    "latitude",
    "longitude",
)
_CHECKOUT_COLUMNS = (
    "user_id",
    "checkout_id",
    "app_id",
    "token",
    "cart_token",
    "checkout_token",
    "referring_site",
    "landing_site_base_url",
    "browser_ip",
    "user_agent",
    "note_attributes",
    "buyer_accepts_marketing",
)


def order_headers(store_orders: DataFrame) -> DataFrame:
    """Return non-deleted raw orders, including test orders, keyed by ``order_id``."""
    return exclude_deleted(store_orders).withColumnRenamed("id", "order_id")


def _join_order_sums(headers: DataFrame, *totals_dfs: DataFrame) -> DataFrame:
    """Left join per-order totals to the headers, filling missing values with zero."""
    for df in totals_dfs:
        headers = headers.join(df, "order_id", "left")
    return headers.fillna(
        0,
        subset=[name for df in totals_dfs for name in df.columns if name != "order_id"],
    )


@built_once
def _line_amounts() -> dict[str, Column]:
    """Build line subtotal and tax expressions. Lines with a null discount are excluded from the order subtotal."""
    return {
        "subtotal_cents": cents("price") * F.col("quantity") - cents("total_discount"),
        "sales_tax_cents": sum_as_cents("tax_lines.price"),
    }


def _select_line_amounts(store_order_lines: DataFrame) -> DataFrame:
    return store_order_lines.select("order_id", *alias_columns(**_line_amounts()))


@built_once
def _line_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in _line_amounts()]


@built_once
def _header_sums() -> dict[str, Column]:
    shipping_taxes = F.flatten(F.array_compact("shipping_lines.tax_lines"))
    return {
        "shipping_cents": sum_as_cents("shipping_lines.discounted_price"),
        "shipping_tax_cents": sum_as_cents(shipping_taxes["price"]),
        "discount_cents": sum_as_cents("discount_codes.amount"),
    }


def with_amounts(
    headers: DataFrame, store_order_lines: DataFrame, store_transactions: DataFrame
) -> DataFrame:
    """Add ``AMOUNT_COLUMNS``, with ordered amounts from the lines and paid amounts from the transactions."""
    line_totals = (
        _select_line_amounts(store_order_lines).groupBy("order_id").agg(*_line_sums())
    )
    payment_totals = payments.order_totals(store_transactions).drop(
        "transaction_count", "last_created_at"
    )
    return _join_order_sums(
        headers.withColumns(_header_sums()), line_totals, payment_totals
    )


def refunded_lines(store_refunds: DataFrame) -> DataFrame:
    """Explode refunds into one row per refunded line, with its ``refund_id``."""
    exploded_df = elements(
        store_refunds, "line_refunds", "line", F.col("id").alias("refund_id")
    )
    return exploded_df.select("refund_id", "line.*")


def with_order_id(df: DataFrame, store_order_lines: DataFrame) -> DataFrame:
    """Add ``order_id`` by joining to the raw lines on ``order_line_id``. Unmatched rows are dropped.

    ``df`` is broadcast when small enough, to avoid shuffling the order lines.
    """
    line_orders = store_order_lines.select(
        F.col("id").alias("order_line_id"), "order_id"
    )
    return skew_join(broadcast_if_small(df), line_orders, "order_line_id", "inner")


@built_once
def _goods_refunds() -> list[Column]:
    return alias_columns(
        subtotal_refund_cents=F.abs(F.sum(cents("subtotal"))),
        sales_tax_refund_cents=F.abs(F.sum(cents("total_tax"))),
    )


def _adjustments(store_refunds: DataFrame) -> DataFrame:
    return elements(store_refunds, "adjustments", "adjustment", "order_id")


@built_once
def _adjustment_sums() -> list[Column]:
    is_shipping = F.col("adjustment.kind") == _SHIPPING_ADJUSTMENT
    amount = cents("adjustment.amount")
    tax = cents("adjustment.tax_amount")
    return alias_columns(
        shipping_refund_cents=F.abs(F.sum(F.when(is_shipping, amount))),
        shipping_tax_refund_cents=F.abs(F.sum(F.when(is_shipping, tax))),
        adjustment_cents=F.sum(F.when(~is_shipping, amount)),
        adjustment_tax_cents=F.sum(F.when(~is_shipping, tax)),
    )


def with_refund_amounts(
    headers: DataFrame, store_refunds: DataFrame, store_order_lines: DataFrame
) -> DataFrame:
    """Add ``REFUND_COLUMNS``. Line refunds roll up to the line's order, and adjustments to the refund's order."""
    line_refunds = with_order_id(
        refunded_lines(store_refunds), store_order_lines
    ).groupBy("order_id")
    adjustments = _adjustments(store_refunds).groupBy("order_id")
    return _join_order_sums(
        headers,
        line_refunds.agg(*_goods_refunds()),
        adjustments.agg(*_adjustment_sums()),
    )


def _label_metafields(store_metafields: DataFrame) -> DataFrame:
    is_label = (F.col("meta_key") == _VOLUME_KEY) | F.col("meta_value").isin(
        *_BUYER_STATUSES
    )
    return store_metafields.filter(is_label).select(
        F.col("owner_id").alias("order_id"), "meta_key", "meta_value"
    )


@built_once
def _metafield_labels() -> list[Column]:
    value = F.col("meta_value")
    # A numeric max uses a hash aggregate, whereas a string max would force a sort of all metafields.
    status_code = F.coalesce(
        *(
            F.when(value == status, ord(letter))
            for status, letter in _BUYER_STATUSES.items()
        )
    )
    volume = F.when(F.col("meta_key") == _VOLUME_KEY, parse_cents(value, max_digits=12))
    return alias_columns(
        member_status=F.char(F.max(status_code)), pv_cents=F.max(volume)
    )


@built_once
def _tag_labels() -> dict[str, Column]:
    type_tags = F.filter(
        F.lit(list(_ORDER_TYPE_TAGS)), lambda tag: F.array_contains("tags", tag)
    )
    return {
        "order_tags": F.transform(type_tags, lambda tag: F.translate(tag, " ", "_")),
        "redeemed_pop_up": is_true(F.array_contains("tags", _POP_UP_TAG)),
    }


def with_labels(headers: DataFrame, store_metafields: DataFrame) -> DataFrame:
    """Add ``LABEL_COLUMNS``, taking the maximum when an order has multiple statuses or volumes.

    Metafields are joined on owner id only, because their owner type is not reliably populated.
    """
    labels = (
        _label_metafields(store_metafields)
        .groupBy("order_id")
        .agg(*_metafield_labels())
    )
    return (
        headers.withColumns(_tag_labels())
        .join(labels, "order_id", "left")
        .fillna(0, subset=["pv_cents"])
    )


def _lookup_order_members(headers: DataFrame, members: DataFrame) -> DataFrame:
    """Look up each order's ``member_id`` using a two-column projection, to avoid shuffling wide rows by customer."""
    order_customers = headers.select("order_id", "customer_id")
    member_ids = shuffle_unless_small(members.select("customer_id", "member_id"))
    return skew_join(order_customers, member_ids, "customer_id", "inner").drop(
        "customer_id"
    )


def _with_child_aggregates(headers: DataFrame, *child_dfs: DataFrame) -> DataFrame:
    """Add amounts, refunds, labels and ``member_id`` with a single aggregation and join.

    The child tables share only ``order_id``, so after the union each aggregate sees nulls in other tables' rows.
    """
    order_aggregates = (
        union_all(child_dfs)
        .groupBy("order_id")
        .agg(
            *_line_sums(),
            *payments.settled_amounts(),
            *_goods_refunds(),
            *_adjustment_sums(),
            *_metafield_labels(),
            F.max("member_id").alias("member_id"),
        )
    )
    enriched_orders = headers.withColumns(_header_sums() | _tag_labels()).join(
        order_aggregates, "order_id", "left"
    )
    return enriched_orders.fillna(
        0, subset=[name for name in order_aggregates.columns if name.endswith("_cents")]
    )


def _flat_name(prefix: str, field: str) -> str:
    return f"{prefix}_{'state' if field == 'province_code' else field}"


@built_once
def flat_addresses() -> list[Column]:
    """Flatten a raw order's shipping and billing addresses into ``ship_to_*`` and ``bill_to_*`` columns."""
    return [
        F.col(f"{address}.{field}").alias(_flat_name(prefix, field))
        for address, prefix in _ADDRESS_PREFIXES.items()
        for field in _ADDRESS_FIELDS
    ]


def nested_addresses() -> dict[str, Column]:
    """Rebuild the raw shipping and billing address structs from the ``flat_addresses`` columns."""
    return {
        address: named_struct(
            **{field: _flat_name(prefix, field) for field in _ADDRESS_FIELDS}
        )
        for address, prefix in _ADDRESS_PREFIXES.items()
    }


def conform_orders(
    headers: DataFrame,
    store_order_lines: DataFrame,
    store_transactions: DataFrame,
    store_refunds: DataFrame,
    store_metafields: DataFrame,
    members: DataFrame,
    in_one_join: bool = False,
) -> DataFrame:
    """Build the wide orders table with amounts, refunds, labels, note attributes, member, addresses and local times.

    The bonus period is the UTC month, so an order placed on the last evening of a local month falls in the next period.

    ``in_one_join`` produces the same rows and is intended for jobs that use every column. Tasks no longer hold a
    separate aggregation and sort for each child table, but Spark cannot prune unused child tables.
    """
    # Parse the long note before the shuffle to reduce its size. note_attributes is kept anyway, so parse it after.
    reference_cols = order_notes.reference_columns()
    if in_one_join:
        enriched_orders = _with_child_aggregates(
            headers.withColumns(reference_cols),
            _select_line_amounts(store_order_lines),
            payments.settled_payments(store_transactions),
            with_order_id(refunded_lines(store_refunds), store_order_lines),
            _adjustments(store_refunds),
            _label_metafields(store_metafields),
            _lookup_order_members(headers, members),
        )
    else:
        # Orders are already unique, but dropDuplicates lets Spark eliminate the join when member_id is unused.
        enriched_orders = (
            headers.withColumns(reference_cols)
            .transform(with_amounts, store_order_lines, store_transactions)
            .transform(with_refund_amounts, store_refunds, store_order_lines)
            .transform(with_labels, store_metafields)
            .join(
                _lookup_order_members(headers, members).dropDuplicates(["order_id"]),
                "order_id",
                "left",
            )
        )
    return enriched_orders.select(
        "order_id",
        "order_number",
        "customer_id",
        "member_id",
        month_start("created_at").alias("bonus_period"),
        *(to_local_time(name).alias(name) for name in _TIME_COLUMNS),
        "cancel_reason",
        "financial_status",
        "fulfillment_status",
        *AMOUNT_COLUMNS,
        *REFUND_COLUMNS,
        *LABEL_COLUMNS,
        *alias_columns(**order_notes.attribute_columns()),
        *reference_cols,
        *flat_addresses(),
        *_CHECKOUT_COLUMNS,
        "test",
        "synced_at",
    )


def summarize(orders: DataFrame) -> DataFrame:
    """Select the available summary columns from the wide orders table or a table derived from it."""
    available_cols = set(orders.columns)
    return orders.select(*(name for name in _SUMMARY_COLUMNS if name in available_cols))
