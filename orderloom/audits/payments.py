"""Reconcile storefront payments against order totals and refunds due."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions import alias_columns
from orderloom.functions.dates import interval_seconds
from orderloom.functions.money import cents, sum_as_cents
from orderloom.operators.sequences import find_successors_within
from orderloom.storefront import payments

# Discount codes of this type are already deducted from the shipping price.
_SHIPPING_CODE_TYPE = "shipping"


def find_payment_mismatches(order_amounts: DataFrame) -> DataFrame:
    """Return orders from ``with_amounts`` whose payments differ from the total of goods, shipping and taxes."""
    goods_discounts = F.filter(
        "discount_codes",
        lambda code: ~code["code_type"].eqNullSafe(_SHIPPING_CODE_TYPE),
    )
    charges = sum(
        map(F.col, ["sales_tax_cents", "shipping_cents", "shipping_tax_cents"]),
        F.col("subtotal_cents"),
    )
    difference = F.col("invoice_cents") - F.col("expected_cents")
    finding = (
        F.when(F.col("invoice_cents") == 0, "unpaid")
        .when(difference > 0, "overpaid")
        .otherwise("underpaid")
    )
    return (
        order_amounts.withColumn(
            "expected_cents", charges - sum_as_cents(goods_discounts["amount"])
        )
        .filter(difference != 0)
        .select(
            "order_id",
            "expected_cents",
            "invoice_cents",
            *alias_columns(difference_cents=difference, finding=finding),
        )
    )


def reconcile_refunds(
    store_refunds: DataFrame, store_transactions: DataFrame
) -> DataFrame:
    """Compare the amounts due and paid per refund id; either the header or the payment may be missing."""
    goods_cents = sum_as_cents("line_refunds.subtotal") + sum_as_cents(
        "line_refunds.total_tax"
    )
    # Adjustments in the buyer's favour are negative.
    adjustment_cents = sum_as_cents("adjustments.amount") + sum_as_cents(
        "adjustments.tax_amount"
    )
    amounts_due = store_refunds.select(
        *alias_columns(refund_id="id", due_cents=goods_cents - adjustment_cents)
    )
    is_refund_payment = (
        (F.col("kind") == payments.REFUND)
        & payments.succeeded()
        & F.col("refund_id").isNotNull()
    )
    amounts_paid = (
        payments.deduplicate_transactions(
            store_transactions.filter(is_refund_payment), "refund_id", "amount"
        )
        .groupBy("refund_id")
        .agg(
            *alias_columns(
                payment_count=F.count("*"), paid_cents=F.sum(cents("amount"))
            )
        )
    )
    finding = (
        F.when(F.col("due_cents").isNull(), "no_header")
        .when(F.col("payment_count") == 0, "no_payment")
        .when(F.col("paid_cents") == F.col("due_cents"), "matched")
        .otherwise("differs")
    )
    joined = amounts_due.join(amounts_paid, "refund_id", "full").fillna(
        0, subset=["payment_count", "paid_cents"]
    )
    return joined.withColumn("finding", finding)


def find_duplicate_charges(
    store_transactions: DataFrame, max_gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Find repeat charges with the same order, amount and gateway within ``max_gap``, ignoring redelivered rows."""
    is_charge = (
        (F.col("kind") == payments.SALE) & payments.succeeded() & (F.col("amount") > 0)
    )
    non_test_charges = store_transactions.filter(is_charge & payments.is_not_test())
    charges = payments.deduplicate_transactions(
        non_test_charges, "gateway", "amount", "created_at"
    )
    match_keys = ["order_id", "amount", "gateway"]
    return find_successors_within(
        charges, match_keys, "created_at", "transaction_id", max_gap
    ).select(
        "transaction_id",
        "previous_id",
        "order_id",
        "gateway",
        *alias_columns(
            amount_cents=cents("amount"), gap_seconds=interval_seconds("gap")
        ),
    )
