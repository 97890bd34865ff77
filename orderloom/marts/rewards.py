"""Rewards that party hosts redeem: credit lines in the legacy system, codes or gift cards in the storefront."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.legacy.codes import REWARD_CREDIT_SKU
from orderloom.storefront import payments
from orderloom.systems import LEGACY, STOREFRONT, union_systems, join_orders

# Substrings that identify a discount code as a party reward; the first is for pop-up parties.
_POP_UP_MARKER = "POP"
_REWARD_MARKERS = (_POP_UP_MARKER, "TS")

_GIFT_CARD_GATEWAY = "gift_card"
_ORDER_COLUMNS = ("created_at", "member_id", "member_status")


def legacy_credits(legacy_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the reward credit lines of the given orders as positive amounts, ignoring quantity."""
    credits = legacy_lines.filter(F.col("sku") == REWARD_CREDIT_SKU).select(
        "order_line_id", "order_id", (-F.col("retail_cents")).alias("credit_cents")
    )
    return join_orders(credits, orders, LEGACY, *_ORDER_COLUMNS).select(
        *credits.columns, *_ORDER_COLUMNS
    )


def _code_credits(
    discount_codes: DataFrame, orders: DataFrame, *markers: str
) -> DataFrame:
    reward_codes = discount_codes.filter(
        F.col("discount_code").rlike("|".join(markers))
    )
    credits = reward_codes.select(
        "order_id", F.col("discount_cents").alias("credit_cents")
    )
    return join_orders(credits, orders, STOREFRONT, *_ORDER_COLUMNS)


def pop_up_credits(discount_codes: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the credits from pop-up party reward codes redeemed on the given orders."""
    return _code_credits(discount_codes, orders, _POP_UP_MARKER)


def gift_card_uses(store_transactions: DataFrame, orders: DataFrame) -> DataFrame:
    """Return gift-card payment attempts on the given orders, including failures, in dollars with UTC timestamps."""
    is_gift_card_sale = (F.col("gateway") == _GIFT_CARD_GATEWAY) & (
        F.col("kind") == payments.SALE
    )
    gift_card_payments = payments.deduplicate_transactions(
        store_transactions.filter(is_gift_card_sale), "amount", "created_at"
    )
    return join_orders(gift_card_payments, orders, STOREFRONT, "member_id").select(
        "transaction_id",
        "order_id",
        F.col("amount").alias("credit_amount"),
        "created_at",
        "member_id",
    )


def unify_rewards(
    discount_codes: DataFrame, orders: DataFrame, credits: DataFrame
) -> DataFrame:
    """Union all reward code credits on the given orders with the legacy credits, dropping duplicate rows."""
    return union_systems(
        _code_credits(discount_codes, orders, *_REWARD_MARKERS),
        credits.drop("order_line_id"),
    ).distinct()


def unify_rewards_v1(gift_card_payments: DataFrame, credits: DataFrame) -> DataFrame:
    """Union the rewards from both systems for v1, in which storefront rewards were gift cards.

    ``credit_amount`` is in dollars on storefront rows and cents on legacy rows, as downstream consumers expect.
    """
    unioned = union_systems(
        gift_card_payments.drop("transaction_id"),
        credits.drop("order_line_id").withColumnRenamed(
            "credit_cents", "credit_amount"
        ),
    )
    return unioned.withColumn(
        "credit_amount", F.col("credit_amount").cast("decimal(18,2)")
    )
