"""Tests for streaming jobs, using hand-written input and restarting the query between batches."""

from datetime import timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from orderloom.session import session_settings
from orderloom.sources.raw import RawTables
from orderloom.streaming.members import MemberAttributes
from orderloom.streaming.payments import (
    HourlyPayments,
    OrderPayments,
    PaymentSessions,
    RefundMatching,
)
from orderloom.streaming.sales import CategorySales, LegacyRefundRollup
from tests.support.comparison import values
from tests.support.rows import NOON, write_rows


def after(**offset):
    return NOON + timedelta(**offset)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def deliver(tmp_path):
    """Provide a helper that writes one file per source, runs the job on all available data and returns its output."""
    file_ids = count()

    def run(job, *rows_per_source):
        for table, rows in zip(job.sources, rows_per_source, strict=True):
            write_rows(
                tmp_path / "landing" / table / f"{next(file_ids)}.parquet", table, rows
            )
        job.start(str(tmp_path / "landing")).awaitTermination()
        return job.read()

    return run


def test_order_payments_are_deduplicated_and_preserved_by_compaction(
    spark, target, deliver
):
    job = OrderPayments(spark, target, compact_every=2)
    sale = {"id": 1, "order_id": 1, "amount": 10}
    deliver(job, [sale, sale, {"id": 2, "order_id": 2, "amount": 7}])
    late_refund = {
        "id": 3,
        "order_id": 1,
        "kind": "refund",
        "amount": 4,
        "created_at": after(days=-900),
    }
    result = deliver(job, [sale, late_refund])
    assert values(result, *result.columns) == [
        (1, 1000, 400, 600, 2, NOON),
        (2, 700, 0, 700, 1, NOON),
    ]
    assert all("snapshot-1" in path for path in result.inputFiles())


@pytest.mark.parametrize(
    "stored", [False, True], ids=["before storing", "after storing"]
)
def test_rows_are_counted_exactly_once_after_mid_batch_failure(
    spark, target, deliver, stored
):
    class FailingHourlyPayments(HourlyPayments):
        def store(self, batch_df, batch_id):
            if stored:
                super().store(batch_df, batch_id)
            raise OSError("stopped")

    with pytest.raises(StreamingQueryException, match="stopped"):
        deliver(
            FailingHourlyPayments(spark, target),
            [{"id": 1, "order_id": 1, "amount": 1}],
        )
    result = deliver(
        HourlyPayments(spark, target),
        [{"id": n, "order_id": 1, "amount": n} for n in (1, 2)],
    )
    assert values(result, "attempt_count", "success_cents") == [(2, 300)]


def test_late_transactions_are_quarantined(spark, target, deliver):
    job = HourlyPayments(spark, target)
    at_cutoff = {
        "id": 1,
        "order_id": 1,
        "status": "error",
        "gateway": None,
        "synced_at": after(hours=72),
    }
    past_cutoff = {
        "id": 2,
        "order_id": 1,
        "amount": 5,
        "gateway": None,
        "synced_at": after(hours=72, microseconds=1),
    }
    result = deliver(job, [at_cutoff, past_cutoff, past_cutoff])
    assert values(result, *result.columns) == [(NOON, "unknown", 1, 0, 1, 0, 1)]
    assert values(spark.read.parquet(f"{job.folder}/late_transactions"), "id") == [2]


def test_out_of_order_payments_are_not_dropped(spark, target, deliver):
    def make_sale(day):
        return {
            "id": day,
            "order_id": 1,
            "amount": 1,
            "created_at": after(days=day),
            "synced_at": after(days=day),
        }

    job = HourlyPayments(spark, target)
    for days in ([400], [200], [0, 400, 200]):
        result = deliver(job, [make_sale(day) for day in days])
    assert values(result, "hour_start", "attempt_count") == [
        (after(days=day), 1) for day in (0, 200, 400)
    ]


def test_small_batch_prunes_session_files_by_order_id(
    spark, target, deliver, monkeypatch
):
    def make_attempt(transaction_id, order_id):
        return {"id": transaction_id, "order_id": order_id, "status": "failure"}

    job = PaymentSessions(spark, target)
    scanned_file_counts = []
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        stored_df = deliver(job, [make_attempt(n, n) for n in range(20)])
    original_read = job.table.read

    def read_spy(near=None):
        scanned_file_counts.append(len((df := original_read(near)).inputFiles()))
        return df

    monkeypatch.setattr(job.table, "read", read_spy)
    result = deliver(
        job, [make_attempt(97, 3), make_attempt(98, 17), make_attempt(99, 500)]
    )
    assert (len(stored_df.inputFiles()), scanned_file_counts[0]) == (20, 2)
    assert values(result, "attempt_count") == [1] * 19 + [2, 2]


def test_refunds_match_regardless_of_arrival_order(spark, target, deliver):
    def make_payment(refund_id, **overrides):
        return {
            "id": refund_id,
            "order_id": 1,
            "refund_id": refund_id,
            "kind": "refund",
            **overrides,
        }

    job = RefundMatching(spark, target)
    headers = [{"id": refund_id, "order_id": 1} for refund_id in (1, 2, 3)]
    assert values(
        deliver(job, [make_payment(1)], headers[1:]), "transaction_id", "matched"
    ) == [(1, False)]
    payments = [
        make_payment(1),
        make_payment(2, created_at=after(hours=72)),
        make_payment(3, created_at=after(hours=-73)),
        make_payment(4),
    ]
    result = deliver(job, payments, headers[:1])
    assert values(result, "transaction_id", "matched") == [
        (1, True),
        (2, True),
        (3, False),
        (4, False),
    ]
    assert values(
        spark.read.option("recursiveFileLookup", True).parquet(job.headers.path),
        "refund_id",
    ) == [1, 2, 3]
    assert not Path(job.folder, "checkpoint", "state").exists()


def test_late_payment_attempt_merges_two_sessions(spark, target, deliver):
    def make_attempt(minute, status):
        return {
            "id": minute,
            "order_id": 1,
            "status": status,
            "created_at": after(minutes=minute),
        }

    job = PaymentSessions(spark, target)
    columns = ("started_at", "ended_at", "attempt_count", "succeeded")
    result = deliver(
        job,
        [
            make_attempt(0, "failure"),
            make_attempt(30, "success"),
            make_attempt(60, "error"),
        ],
    )
    last_session = (after(minutes=60), after(minutes=60), 1, False)
    assert values(result, *columns) == [(NOON, NOON, 1, False), last_session]
    result = deliver(job, [make_attempt(15, "pending"), make_attempt(0, "failure")])
    assert values(result, *columns) == [
        (NOON, after(minutes=30), 3, True),
        last_session,
    ]


def test_refund_is_buffered_until_original_sale_arrives(spark, target, deliver):
    def make_refund(order_id, amount):
        return {
            "order_number": order_id,
            "order_source": 904,
            "original_order": 1,
            "total_invoice": amount,
        }

    job = LegacyRefundRollup(spark, target)
    assert deliver(job, [make_refund(2, 4)]).isEmpty()
    result = deliver(job, [{"order_number": 1, "total_invoice": 10}, make_refund(3, 6)])
    assert values(result, *result.columns) == [(1, 1000, 2, 1000, 0, "refunded")]


def test_category_sales_accumulate_across_batches(spark, sources, target, deliver):
    catalog = [
        {"sku": "A", "entry": {"category_name": "Brush"}},
        {"sku": "B"},
        {"sku": "K", "skuable_type": "Bundle"},
    ]
    job = CategorySales(
        spark, target, RawTables(spark, sources(catalog_skus=catalog))["catalog_skus"]
    )
    lines = [
        {"id": n, "order_id": 1, "sku": sku}
        for n, sku in enumerate(["A", "B", None, "A", "K", "a"])
    ]
    deliver(job, lines[:3])
    result = deliver(job, lines[3:])
    assert values(result, "category", "line_count") == [
        ("Brush", 2),
        ("Bundle", 1),
        ("unknown", 1),
        ("unmapped", 2),
    ]
    assert values(spark.read.parquet(f"{job.folder}/lines"), "id") == list(range(6))


def test_only_newer_metafields_update_member_attributes(spark, target, deliver):
    def make_field(field_id, key, value, day):
        return {
            "id": field_id,
            "owner_id": 1,
            "meta_key": key,
            "meta_value": value,
            "updated_at": after(days=day),
        }

    job = MemberAttributes(spark, target)
    deliver(
        job,
        [
            make_field(1, "LegacyID", "10", 1),
            make_field(2, "MentorID", "20", 1),
            make_field(3, "distributor_status", "D", 1),
        ],
    )
    result = deliver(
        job, [make_field(4, "LegacyID", "99", 0), make_field(5, "MentorID", None, 1)]
    )
    assert values(result, *result.columns) == [(1, "10", None, "D", after(days=1))]
