"""Tests for merging legacy and storefront orders."""

from datetime import date, datetime

import pytest

from orderloom.legacy.queries import legacy_orders_conformed
from orderloom.marts.queries import migrated_order_exclusion
from orderloom.plans.views import Views
from tests.support.comparison import values

LEGACY_SALES = [{"order_number": number} for number in (1, 2, 3, 4)]


def make_copied_order(order_id, legacy_reference, **overrides):
    return {
        "id": order_id,
        "note": f"Copied\nRelay: 55\nLegacy:{legacy_reference}",
        **overrides,
    }


def test_legacy_refunds_roll_up_to_original_order(spark, sources):
    sales = [
        {"order_number": number, "order_source": 903, "total_invoice": 10}
        for number in (1, 2, 3, 4)
    ]
    refund_rows = [
        (1, 4, 5),
        (1, 6, 1),
        (2, 4, 5),
        (3, 11, 5),
        (4, 10, 9),
        (4, 10, None),
    ]
    refunds = [
        {
            "order_number": n,
            "order_source": 904,
            "original_order": sale,
            "total_invoice": amount,
            "order_status": status,
        }
        for n, (sale, amount, status) in enumerate(refund_rows, start=10)
    ]
    orders = legacy_orders_conformed(spark, sources(legacy_orders=sales + refunds))
    assert values(
        orders, "order_id", "net_cents", "financial_status", "order_tags"
    ) == [
        (1, 0, "refunded", []),
        (2, 600, "partially_refunded", []),
        (3, -100, "paid", []),
        (4, 1000, "paid", ["Subscription_Order"]),
    ]


def test_deduplication_requires_exact_reference_from_non_deleted_order(spark, sources):
    store_orders = [
        make_copied_order(1, "  1", test=True),
        make_copied_order(2, " 2 "),
        make_copied_order(3, "03"),
        make_copied_order(4, "4", is_deleted=True),
    ]
    orders = Views.read(
        spark, sources(legacy_orders=LEGACY_SALES, store_orders=store_orders)
    ).orders
    assert values(orders.filter("source = 'legacy'"), "order_id") == [2, 3, 4]
    assert values(orders.filter("source = 'storefront'"), "order_id") == [2, 3]


@pytest.mark.parametrize(
    ("ignore_null_references", "kept"), [(False, []), (True, [2, 3, 4])]
)
def test_null_note_drops_all_legacy_orders_unless_ignored(
    spark, sources, ignore_null_references, kept
):
    source_dir = sources(
        legacy_orders=LEGACY_SALES,
        store_orders=[make_copied_order(1, "1"), {"id": 2, "note": None}],
    )
    orders = Views.read(spark, source_dir, ignore_null_references).orders
    assert values(orders.filter("source = 'legacy'"), "order_id") == kept


@pytest.mark.parametrize(
    ("note", "unnamed"),
    [("", (2, 0, False, True, True)), (None, (2, 0, None, False, True))],
)
def test_only_null_note_makes_migration_status_unknown(spark, sources, note, unnamed):
    source_dir = sources(
        legacy_orders=LEGACY_SALES[:2],
        store_orders=[make_copied_order(1, "1"), {"id": 2, "note": note}],
    )
    decisions = migrated_order_exclusion(spark, source_dir)
    assert values(decisions, *decisions.columns) == [
        (1, 1, True, False, False),
        unnamed,
    ]


def test_legacy_orders_are_not_excluded_without_storefront_orders(spark, sources):
    decisions = migrated_order_exclusion(spark, sources(legacy_orders=LEGACY_SALES[:1]))
    assert values(decisions, *decisions.columns) == [(1, 0, False, True, True)]


def test_bonus_period_uses_utc_for_orders_and_local_time_for_refunds(spark, sources):
    created_at = datetime(2024, 6, 1, 3)
    views = Views.read(
        spark,
        sources(
            store_orders=[{"id": 1, "created_at": created_at}],
            store_transactions=[
                {"id": 1, "order_id": 1, "kind": "refund", "created_at": created_at}
            ],
        ),
    )
    assert values(views.orders, "bonus_period", "created_at") == [
        (date(2024, 6, 1), datetime(2024, 5, 31, 21))
    ]
    assert values(views.refunds, "bonus_period") == [date(2024, 5, 1)]


def test_child_table_joins_do_not_duplicate_orders(spark, sources):
    adjustments = [
        {"kind": kind, "amount": -1}
        for kind in ("shipping_refund", "restocking_fee", "refund_discrepancy")
    ]
    source_dir = sources(
        store_orders=[{"id": 1}],
        store_order_lines=[
            {"id": line_id, "order_id": 1, "price": 5} for line_id in (1, 2)
        ],
        store_transactions=[
            {"id": payment_id, "order_id": 1, "amount": 3} for payment_id in (1, 1, 2)
        ],
        store_refunds=[{"id": 1, "order_id": 1, "adjustments": adjustments}],
        store_metafields=[
            {
                "id": metafield_id,
                "owner_id": 1,
                "meta_key": "order_type",
                "meta_value": value,
            }
            for metafield_id, value in enumerate(
                ["Consumer Order", "Distributor Order"]
            )
        ],
    )
    columns = (
        "subtotal_cents",
        "invoice_cents",
        "shipping_refund_cents",
        "adjustment_cents",
        "member_status",
    )
    assert values(Views.read(spark, source_dir).orders, *columns) == [
        (1000, 600, 100, -200, "D")
    ]
