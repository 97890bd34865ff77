"""Example-based tests for the audits, covering nulls, ties and boundary values."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from orderloom.audits import queries
from tests.support.comparison import collect_sorted_rows, values
from tests.support.rows import NOON


def test_integrity_report_counts_duplicates_and_dangling_references(spark, sources):
    source_dir = sources(
        store_orders=[{"id": 1, "customer_id": None, "is_deleted": True}],
        store_order_lines=[{"id": 5, "order_id": 1}],
        store_transactions=[{"id": 1, "order_id": 9}] * 3 + [{"id": 2, "order_id": 1}],
        store_refunds=[
            {
                "id": 1,
                "order_id": 1,
                "line_refunds": [{"order_line_id": 6}, {"order_line_id": 7}],
            },
            {
                "id": 2,
                "order_id": 1,
                "line_refunds": [{"order_line_id": 5}, {"order_line_id": None}, None],
            },
        ],
    )
    report = queries.source_integrity_report(spark, source_dir)
    checks = values(
        report, "table_name", "column_name", "rule_name", "checked_rows", "failed_rows"
    )
    assert len(checks) == 13
    assert [check for check in checks if check[-1]] == [
        ("store_refunds", "line_refunds", "reference", 2, 1),
        ("store_transactions", "id", "unique", 4, 2),
        ("store_transactions", "order_id", "reference", 4, 3),
    ]


def test_row_is_late_only_when_lag_in_whole_seconds_exceeds_one_day(spark, sources):
    lags = [
        timedelta(days=1, microseconds=999_999),
        timedelta(days=1, seconds=1),
        timedelta(days=17),
    ]
    source_dir = sources(
        store_transactions=[
            {"id": n, "order_id": 1, "synced_at": NOON + lag}
            for n, lag in enumerate(lags)
        ]
        * 2,
        store_refunds=[
            {"id": 1, "order_id": 1, "synced_at": NOON - timedelta(microseconds=1)}
        ],
    )
    assert collect_sorted_rows(queries.source_sync_lag(spark, source_dir)) == [
        (
            "store_refunds",
            date(2024, 3, 1),
            1,
            0,
            0,
            -1,
            NOON - timedelta(microseconds=1),
        ),
        (
            "store_transactions",
            date(2024, 3, 1),
            3,
            2,
            1,
            17 * 86_400,
            datetime(2024, 4, 1, 12),
        ),
    ]


def test_unmapped_skus_are_classified_by_first_matching_rule(spark, sources):
    skus = ["A", None, "", " A", "GONE", "a"]
    legacy_lines = [("Discount", 1, False), ("X", None, False), ("X", 5, True)]
    source_dir = sources(
        catalog_skus=[{"sku": "A"}, {"sku": "GONE", "entry": None}],
        store_order_lines=[
            {"id": n, "order_id": 1, "sku": sku, "price": 1.5, "quantity": 2}
            for n, sku in enumerate(skus)
        ],
        legacy_order_lines=[
            {
                "id": n,
                "order_number": 1,
                "order_line": n,
                "item_code": code,
                "price_1": price,
                "is_deleted": deleted,
            }
            for n, (code, price, deleted) in enumerate(legacy_lines)
        ],
    )
    assert collect_sorted_rows(queries.sku_mapping_gaps(spark, source_dir)) == [
        ("legacy", "X", 1, 0, "unknown"),
        ("storefront", "", 2, 600, "blank"),
        ("storefront", " A", 1, 300, "padded"),
        ("storefront", "GONE", 1, 300, "no_product"),
        ("storefront", "a", 1, 300, "unknown"),
    ]


def test_expected_totals_subtract_all_discount_codes_except_shipping(spark, sources):
    codes = [
        {"amount": 1},
        {"amount": 1},
        {"amount": None},
        {"amount": 4, "code_type": "shipping"},
    ]
    shipping = [{"discounted_price": 3, "tax_lines": [{"price": 0.25}]}]
    source_dir = sources(
        store_orders=[
            {"id": n, "discount_codes": codes, "shipping_lines": shipping, "test": True}
            for n in (1, 2, 3, 4)
        ],
        store_order_lines=[
            {"id": n, "order_id": n, "price": 10, "tax_lines": [{"price": 0.5}]}
            for n in (1, 2, 3, 4)
        ],
        store_transactions=[
            {"id": n, "order_id": n, "amount": amount}
            for n, amount in ((1, 11.75), (2, 11.76), (3, 11.74))
        ],
    )
    assert collect_sorted_rows(
        queries.order_total_reconciliation(spark, source_dir)
    ) == [
        (2, 1175, 1176, 1, "overpaid"),
        (3, 1175, 1174, -1, "underpaid"),
        (4, 1175, 0, -1175, "unpaid"),
    ]


def test_refunds_are_reconciled_with_payments(spark, sources):
    due = {
        "line_refunds": [{"subtotal": 2}] * 2,
        "adjustments": [{"amount": -1, "tax_amount": -0.1}],
    }
    payments = [
        (1, 1, 5),
        (1, 1, 5),
        (2, 1, 0.1),
        (3, 2, None),
        (4, 9, 7),
        (5, None, 7),
    ]
    source_dir = sources(
        store_refunds=[
            {"id": 1, "order_id": 1, **due},
            {"id": 2, "order_id": 1, **due},
            {"id": 3, "order_id": 1},
        ],
        store_transactions=[
            {
                "id": n,
                "order_id": 8,
                "refund_id": refund_id,
                "amount": amount,
                "kind": "refund",
                "test": True,
            }
            for n, refund_id, amount in payments
        ],
    )
    assert collect_sorted_rows(queries.refund_reconciliation(spark, source_dir)) == [
        (1, 510, 2, 510, "matched"),
        (2, 510, 1, 0, "differs"),
        (3, 0, 0, 0, "no_payment"),
        (9, None, 1, 700, "no_header"),
    ]


def test_matching_charge_within_ten_minutes_of_previous_is_duplicate(spark, sources):
    def make_charge(charge_id, offset_seconds, **overrides):
        created_at = NOON + timedelta(seconds=offset_seconds)
        return {
            "id": charge_id,
            "order_id": 1,
            "amount": 5,
            "gateway": None,
            "created_at": created_at,
            **overrides,
        }

    charges = [
        make_charge(2, 0),
        make_charge(2, 0),
        make_charge(1, 0),
        make_charge(3, 600),
        make_charge(4, 1200.5),
        make_charge(5, 1202),
    ]
    variants = [{"gateway": "card"}, {"amount": 6}, {"test": True}, {"status": "error"}]
    non_duplicates = [
        make_charge(charge_id, 1, **variant)
        for charge_id, variant in enumerate(variants, start=6)
    ]
    assert collect_sorted_rows(
        queries.duplicate_charges(
            spark, sources(store_transactions=charges + non_duplicates)
        )
    ) == [
        (2, 1, 1, None, 500, 0),
        (3, 2, 1, None, 500, 600),
        (5, 4, 1, None, 500, 1),
    ]


def test_migrated_orders_are_classified_by_first_matching_rule(spark, sources):
    legacy_references = {
        1: " 11",
        2: "12",
        3: "13 ",
        4: "14",
        5: "014",
        6: "99",
        7: "x",
    }
    source_dir = sources(
        store_orders=[
            {"id": n, "note": f"\n\nLegacy:{reference}"}
            for n, reference in legacy_references.items()
        ],
        legacy_orders=[
            {"order_number": n, "total_invoice": None if n == 12 else 0}
            for n in (11, 12, 13, 14)
        ],
    )
    assert collect_sorted_rows(queries.migration_reconciliation(spark, source_dir)) == [
        (1, 11, 1, 0, 0, "matched"),
        (2, 12, 1, 0, None, "amount_differs"),
        (3, 13, 1, 0, 0, "not_excluded"),
        (4, 14, 2, 0, 0, "claimed_twice"),
        (5, 14, 2, 0, 0, "claimed_twice"),
        (6, 99, 1, 0, None, "missing"),
    ]


def test_kit_is_balanced_within_one_cent_tolerance(spark, sources):
    kits = {1: (1, [1, 2, 3]), 2: (1, [1, 5]), 3: (None, []), 4: (-1, [1, 5])}
    kit_heads = [
        {
            "id": 10 * n,
            "order_number": n,
            "order_line": 0,
            "item_code": "KIT",
            "flag_2": "P",
            "price_1": price,
        }
        for n, (price, _) in kits.items()
    ]
    components = [
        {
            "id": 10 * n + line,
            "order_number": n,
            "order_line": line,
            "item_code": "A",
            "kit_line": kit_line,
        }
        for n, (_, kit_lines) in kits.items()
        for line, kit_line in enumerate(kit_lines, start=1)
    ]
    source_dir = sources(
        catalog_skus=[
            {"sku": "KIT", "skuable_type": "Bundle"},
            {"sku": "A", "entry": {"price": 7}},
        ],
        legacy_orders=[{"order_number": n} for n in kits],
        legacy_order_lines=kit_heads + components,
    )
    assert collect_sorted_rows(queries.kit_allocation_audit(spark, source_dir)) == [
        (10, 1, "KIT", 100, 3, Decimal("99.99"), Decimal("0.01"), "balanced"),
        (20, 2, "KIT", 100, 1, 50, 50, "under"),
        (30, 3, "KIT", 0, 0, 0, 0, "no_components"),
        (40, 4, "KIT", -100, 1, -50, -50, "over"),
    ]
