"""Storefront payment transactions. A transaction can be delivered more than once and must be deduplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import built_once, is_true, alias_columns
from orderloom.functions.dates import to_local_time, month_start
from orderloom.functions.money import cents, total
from orderloom.operators.joins import skew_join

SALE = "sale"
REFUND = "refund"
AUTHORIZATION = "authorization"


def succeeded() -> Column:
    """Return whether a transaction succeeded."""
    return F.col("status") == "success"


def is_failed() -> Column:
    """Return whether a transaction was declined or errored; a pending one has neither failed nor succeeded."""
    return F.col("status").isin("failure", "error")


def is_not_test() -> Column:
    """Return whether an order or transaction is not a test; a null flag is treated as non-test."""
    return ~is_true("test")


def deduplicate_transactions(transactions: DataFrame, *columns: str) -> DataFrame:
    """Select ``transaction_id``, ``order_id`` and the given columns, and drop duplicate rows.

    Redelivered rows are exact duplicates, so projecting first is safe and keeps the shuffle small.
    """
    return transactions.select(
        F.col("id").alias("transaction_id"), "order_id", *columns
    ).distinct()


def settled_payments(store_transactions: DataFrame) -> DataFrame:
    """Return deduplicated successful sales and refunds, including test transactions."""
    settled = store_transactions.filter(succeeded() & F.col("kind").isin(SALE, REFUND))
    return deduplicate_transactions(settled, "kind", "amount", "created_at")


@built_once
def settled_amounts() -> list[Column]:
    """Return aggregate expressions over ``settled_payments`` for the charged, refunded and net amounts."""
    charged, refunded = (
        total(F.when(F.col("kind") == kind, cents("amount"))) for kind in (SALE, REFUND)
    )
    return alias_columns(
        invoice_cents=charged, refund_cents=refunded, net_cents=charged - refunded
    )


def order_totals(store_transactions: DataFrame) -> DataFrame:
    """Aggregate charges and refunds per order, including test transactions. Also supports streaming input."""
    activity_aggs = alias_columns(
        transaction_count=F.count("*"), last_created_at=F.max("created_at")
    )
    return (
        settled_payments(store_transactions)
        .groupBy("order_id")
        .agg(*settled_amounts(), *activity_aggs)
    )


def is_refund_payment() -> Column:
    """Return whether a transaction is a successful refund whose test flag is explicitly false."""
    return (F.col("kind") == REFUND) & succeeded() & ~F.col("test")


def refund_payments(store_transactions: DataFrame) -> DataFrame:
    """Return deduplicated refund payments."""
    return deduplicate_transactions(
        store_transactions.filter(is_refund_payment()),
        "refund_id",
        "amount",
        "created_at",
        "processed_at",
    )


def paid_refunds(store_transactions: DataFrame, store_refunds: DataFrame) -> DataFrame:
    """Return refund payments in local time, joined to their headers. ``refund_id`` is null if no header matches."""
    headers = store_refunds.select(
        "order_id", "note", "restock", *alias_columns(refund_id="id", header_id="id")
    )
    return skew_join(
        refund_payments(store_transactions), headers, ["refund_id", "order_id"]
    ).select(
        "transaction_id",
        "order_id",
        *alias_columns(
            refund_id="header_id",
            refunded_at=to_local_time("created_at"),
            processed_at=to_local_time("processed_at"),
            bonus_period=month_start(to_local_time("created_at")),
            refund_cents=cents("amount"),
        ),
        "note",
        "restock",
    )
