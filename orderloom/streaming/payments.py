"""Streaming jobs on storefront transactions.

Late-arriving payments must never be dropped, so none of these jobs uses a watermark.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions import is_true, alias_columns
from orderloom.functions.dates import elapsed, hour_start, time_bucket
from orderloom.functions.money import cents, total
from orderloom.operators.frames import cached, union_all
from orderloom.operators.joins import skew_join
from orderloom.sources.tables import KeyedTable, TotalsTable
from orderloom.storefront import payments
from orderloom.streaming.job import StreamJob

_REFUND_KEY = ("refund_id", "order_id")
_PAYMENT_COLUMNS = (
    "transaction_id",
    "order_id",
    "refund_id",
    "refund_cents",
    "refunded_at",
)
_HEADER_COLUMNS = ("header_created_at", "note", "restock")


class OrderPayments(StreamJob):
    """Maintains each order's paid and refunded totals, using the same aggregation as the batch jobs."""

    name = "order_payments"
    sources = ("store_transactions",)
    keys = ("order_id",)

    def changes(self, transactions: DataFrame) -> DataFrame:
        return payments.order_totals(transactions)


class HourlyPayments(StreamJob):
    """Counts payment attempts and failures per UTC hour and gateway, for monitoring.

    A transaction that arrives more than 72 hours after it was created is only counted as late, and is written
    to the side table ``late_transactions``. Files may land in any order, as the deduplication state keeps every id.
    """

    name = "hourly_payments"
    sources = ("store_transactions",)
    keys = ("hour_start", "gateway")
    output_mode = "append"
    table_type = TotalsTable

    late_after = timedelta(hours=72)

    def changes(self, transactions: DataFrame) -> DataFrame:
        return transactions.filter(
            (F.col("kind") == payments.SALE) & payments.is_not_test()
        ).dropDuplicates(["id"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = elapsed("created_at", "synced_at") > self.late_after
        is_success = ~is_late & payments.succeeded()
        group_keys = alias_columns(
            hour_start=hour_start("created_at"),
            gateway=F.coalesce("gateway", F.lit("unknown")),
        )
        metrics = alias_columns(
            attempt_count=F.count_if(~is_late),
            success_count=F.count_if(is_success),
            failure_count=F.count_if(~is_late & payments.is_failed()),
            success_cents=total(F.when(is_success, cents("amount"))),
            late_count=F.count_if(is_late),
        )
        with cached(batch_df):
            self.append("late_transactions", batch_df.filter(is_late), batch_id)
            self.table.write(batch_df.groupBy(*group_keys).agg(*metrics), batch_id)


class RefundMatching(StreamJob):
    """Matches each refund payment to its header, regardless of arrival order or delay.

    Each header is stored once, in the side table ``headers``. A payment is written immediately, matched or not, and an
    unmatched one is retried when its header arrives. Both tables are sorted by order id, so a batch reads only
    the relevant files. A stream-stream join would instead keep both sides in state indefinitely.
    """

    name = "refund_matching"
    sources = ("store_transactions", "store_refunds")
    keys = ("transaction_id",)
    output_mode = "append"
    sorted_by = "order_id"

    max_apart = timedelta(hours=72)

    def __init__(
        self, spark: SparkSession, target: str, compact_every: int = 100
    ) -> None:
        super().__init__(spark, target, compact_every)
        self.headers = KeyedTable(
            spark, f"{self.folder}/headers", ["refund_id"], self.sorted_by
        )

    def changes(self, transactions: DataFrame, refunds: DataFrame) -> DataFrame:
        # A redelivered payment just upserts the same row, so no deduplication state is needed.
        refund_payments = transactions.filter(payments.is_refund_payment()).select(
            *_REFUND_KEY,
            *alias_columns(
                transaction_id="id",
                refund_cents=cents("amount"),
                refunded_at="created_at",
            ),
        )
        headers = refunds.select(
            "order_id",
            *alias_columns(refund_id="id", header_created_at="created_at"),
            "note",
            "restock",
        )
        return union_all([refund_payments, headers])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            is_payment = F.col("transaction_id").isNotNull()
            new_headers, payments_to_match = batch_df.filter(
                ~is_payment
            ), batch_df.filter(is_payment).select(*_PAYMENT_COLUMNS)
            self.headers.write(
                new_headers.select(*_REFUND_KEY, *_HEADER_COLUMNS).distinct(), batch_id
            )
            if batch_id > 0:
                unmatched_payments = self.table.read(near=new_headers).filter(
                    ~F.col("matched")
                )
                payments_to_retry = skew_join(
                    unmatched_payments, new_headers, _REFUND_KEY, "left_semi"
                )
                payments_to_match = payments_to_match.union(
                    payments_to_retry.select(*_PAYMENT_COLUMNS)
                )
            self.table.write(
                self._match(
                    payments_to_match.distinct(), self.headers.read(near=batch_df)
                ),
                batch_id,
            )

    def compact(self) -> None:
        self.headers.compact()
        super().compact()

    def _match(self, refund_payments: DataFrame, headers: DataFrame) -> DataFrame:
        is_matched = is_true(
            F.abs(elapsed("header_created_at", "refunded_at")) <= self.max_apart
        )
        header_columns = {
            name: F.when(is_matched, F.col(name)) for name in _HEADER_COLUMNS
        }
        return skew_join(refund_payments, headers, _REFUND_KEY).select(
            *_PAYMENT_COLUMNS, *alias_columns(matched=is_matched, **header_columns)
        )


class PaymentSessions(StreamJob):
    """Sessionizes each order's payment attempts using a 30-minute inactivity gap.

    A late attempt can merge two stored sessions, which Spark's session windows cannot express without a
    watermark. Each batch is therefore merged into the stored sessions of the affected orders, reading only
    the table files for those orders.
    """

    name = "payment_sessions"
    sources = ("store_transactions",)
    keys = ("order_id",)
    output_mode = "append"
    sorted_by = "order_id"

    idle_time = timedelta(minutes=30)

    def changes(self, transactions: DataFrame) -> DataFrame:
        attempts = transactions.filter(
            F.col("kind").isin(payments.SALE, payments.AUTHORIZATION)
        )
        return payments.deduplicate_transactions(
            attempts, "status", "created_at"
        ).select(
            "order_id",
            *alias_columns(
                started_at="created_at",
                ended_at="created_at",
                attempt_count=F.lit(1),
                failure_count=is_true(payments.is_failed()).cast("int"),
                succeeded=is_true(payments.succeeded()),
            ),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Attempts in the same time bucket of width idle_time always share a session. Pre-aggregating them limits
        # the window below to two rows per hour, however many attempts an order has.
        with cached(
            _merge_sessions(batch_df, time_bucket("started_at", self.idle_time))
        ) as partial_sessions:
            if batch_id > 0:
                partial_sessions = partial_sessions.unionByName(
                    self.table.read(near=partial_sessions)
                )
            self.table.write(self._chain(partial_sessions), batch_id)

    def read(self) -> DataFrame:
        """Return the sessions with at least one failed attempt."""
        return self.table.read().filter(F.col("failure_count") > 0)

    def _chain(self, partial_sessions: DataFrame) -> DataFrame:
        order_window = Window.partitionBy("order_id").orderBy("started_at")
        previous_end = F.max("ended_at").over(
            order_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = elapsed(previous_end, "started_at") >= self.idle_time
        flagged_df = partial_sessions.withColumn("after_pause", is_new_session)
        return _merge_sessions(flagged_df, F.count_if("after_pause").over(order_window))


def _merge_sessions(partial_sessions: DataFrame, session_key: Column) -> DataFrame:
    session_aggs = alias_columns(
        started_at=F.min("started_at"),
        ended_at=F.max("ended_at"),
        attempt_count=F.sum("attempt_count"),
        failure_count=F.sum("failure_count"),
        succeeded=F.bool_or("succeeded"),
    )
    return (
        partial_sessions.withColumn("session", session_key)
        .groupBy("order_id", "session")
        .agg(*session_aggs)
        .drop("session")
    )
