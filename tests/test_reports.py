"""Example-based tests for the exact reports, covering nulls, ties and boundary values."""

import json
from datetime import date, datetime, timedelta

import pytest

from orderloom.reports import queries
from tests.support.comparison import collect_sorted_rows, values
from tests.support.rows import NOON

MARCH = date(2021, 3, 1)


def sale(order_id, dollars=None, day=0, **overrides):
    return {
        "order_number": order_id,
        "total_invoice": dollars,
        "entry_date": MARCH + timedelta(day),
        **overrides,
    }


def refund(order_id, original_order_id, dollars=None, day=0, **overrides):
    return sale(
        order_id,
        dollars,
        day,
        order_source=904,
        original_order=original_order_id,
        **overrides,
    )


def noon_on_day(day):
    return datetime(2021, 3, 1, 12) + timedelta(day)


def legacy_lines(*lines):
    return [
        {
            "id": n,
            "order_line": n,
            "order_number": order_id,
            "item_code": sku,
            "price_1": price,
        }
        for n, (order_id, sku, price) in enumerate(lines)
    ]


def make_payments(order_ids):
    return [{"id": n, "order_id": n, "amount": 10} for n in order_ids]


def test_revenue_rollup_counts_distinct_buyers_at_each_level(spark, sources):
    orders = [
        sale(1, 5, member_id=7, member_status="D"),
        sale(2, None, member_id=7),
        sale(3, 2, bonus_period="x"),
    ]
    rollup_df = queries.monthly_revenue_rollup(
        spark, sources(legacy_orders=[*orders, sale(4, 9, order_status=9)])
    )
    group_columns = ("rollup_level", "period", "source", "member_status")
    assert values(
        rollup_df, *group_columns, "order_count", "buyer_count", "net_cents"
    ) == [
        (0, "2021-03", "legacy", "D", 1, 1, 500),
        (0, "2021-03", "legacy", "unknown", 1, 1, 0),
        (0, "unknown", "legacy", "unknown", 1, 0, 200),
        (1, "2021-03", "legacy", "all", 2, 1, 500),
        (1, "unknown", "legacy", "all", 1, 0, 200),
        (2, "2021-03", "all", "all", 2, 1, 500),
        (2, "unknown", "all", "all", 1, 0, 200),
        (3, "all", "all", "all", 3, 1, 700),
    ]


def test_daily_net_cash_fills_date_gaps_and_uses_28_day_rolling_window(spark, sources):
    orders = [sale(1, 10), sale(2, 99, entry_date=None), refund(3, 1, 4, day=28)]
    daily_rows = collect_sorted_rows(
        queries.daily_net_cash(spark, sources(legacy_orders=orders))
    )
    assert len(daily_rows) == 29
    assert [daily_rows[0], *daily_rows[27:]] == [
        (date(2021, 3, 1), 1000, 0, 1000, 1000, 1000),
        (date(2021, 3, 28), 0, 0, 0, 1000, 1000),
        (date(2021, 3, 29), 0, 400, -400, -400, 600),
    ]


def test_refund_lag_percentiles_use_nearest_rank(spark, sources):
    refunds = [
        refund(10 + n, 1, n or None, day, bonus_period="202112")
        for n, day in enumerate([-2, 30, 31, 90])
    ]
    profile_df = queries.refund_lag_profile(
        spark, sources(legacy_orders=[sale(1), *refunds])
    )
    assert collect_sorted_rows(profile_df) == [("legacy", MARCH, 4, 2, 600, 30, 90)]


def test_refunded_tax_is_attributed_to_local_month_of_refund(spark, sources):
    shipping = {
        "shipping_address": {"province_code": "ID"},
        "shipping_lines": [{"tax_lines": [{"price": 0.5}]}],
    }
    tax_refund = {
        "line_refunds": [{"total_tax": 1}, {"total_tax": None}],
        "adjustments": [{"tax_amount": -0.25}],
    }
    refunds = [
        (1, "2024-04-01 05:59"),
        (1, "2024-04-01 06:00"),
        (2, "2024-04-01 06:00"),
    ]
    source_dir = sources(
        store_orders=[
            {"id": 1, **shipping},
            {"id": 2, **shipping, "fulfillment_status": "cancelled"},
        ],
        store_order_lines=[{"id": 1, "order_id": 1, "tax_lines": [{"price": 3}]}],
        store_refunds=[
            {"id": n, "order_id": order_id, "created_at": ts, **tax_refund}
            for n, (order_id, ts) in enumerate(refunds)
        ],
        legacy_orders=[
            sale(1),
            refund(2, 1, sales_tax=2, entry_date=None),
            refund(3, 1, sales_tax=9, order_status=1),
        ],
    )
    assert collect_sorted_rows(queries.sales_tax_by_state(spark, source_dir)) == [
        ("ID", "2024-03", 1, 1, 350, 125, 225),
        ("ID", "2024-04", 0, 1, 0, 125, -125),
        ("unknown", "2021-03", 1, 0, 0, 0, 0),
        ("unknown", "unknown", 0, 1, 0, 200, -200),
    ]


def test_refunds_are_attributed_to_sale_period_without_duplicating_sales(
    spark, sources
):
    source_dir = sources(
        legacy_orders=[sale(1), refund(2, 1, bonus_period="202112"), refund(3, 1)],
        legacy_order_lines=legacy_lines(
            (1, "A", 10), (1, "A", None), (2, "A", 3), (3, "A", 3), (3, "B", 1)
        ),
    )
    assert collect_sorted_rows(queries.product_net_sales(spark, source_dir)) == [
        (MARCH, "A", 2, 2, 1000, 600, 400),
        (MARCH, "B", 0, 1, 0, 100, -100),
    ]


def test_top_five_products_break_ties_by_sku_and_report_share_of_category_total(
    spark, sources
):
    prices = {"a": 1, "B": 1, "C": 1, "D": 1, "E": 1, "F": 5}
    source_dir = sources(
        catalog_skus=[{"sku": "free"}]
        + [{"sku": sku, "entry": {"category_name": "Lash"}} for sku in prices],
        legacy_orders=[sale(1)],
        legacy_order_lines=legacy_lines(
            (1, "free", 0), *((1, sku, price) for sku, price in prices.items())
        ),
    )
    top_products_df = queries.top_products_by_category(spark, source_dir)
    assert values(
        top_products_df, "category_name", "sales_rank", "sku", "category_share"
    ) == [
        ("Lash", 1, "F", 0.5),
        *(("Lash", rank, sku, 0.1) for rank, sku in enumerate("BCDE", start=2)),
        ("unknown", 1, "free", None),
    ]


def test_bundle_sales_use_max_type_by_sku_with_title_fallback(spark, sources):
    def make_custom_bundle_line(line_id, title):
        return {
            "id": line_id,
            "order_id": 1,
            "properties": [{"value": value} for value in (title, "$3", "", "2", "A")],
        }

    bundle = {"title": "Duo", "variants": [{"id": 1, "sku": "KIT"}]}
    source_dir = sources(
        catalog_skus=[{"sku": "KIT", "skuable_type": "Bundle"}],
        store_products=[
            {"id": n, "tags": ["Bundle", tag], **bundle}
            for n, tag in enumerate(["Bundle_Custom", "Bundle_Fixed"])
        ],
        legacy_orders=[sale(1, entry_date=None)],
        legacy_order_lines=legacy_lines((1, "KIT", 5)),
        store_orders=[{"id": 1}],
        store_order_lines=[
            make_custom_bundle_line(1, "Duo"),
            make_custom_bundle_line(2, "duo"),
        ],
    )
    assert collect_sorted_rows(queries.bundle_sales_by_type(spark, source_dir)) == [
        ("legacy", "unknown", "Bundle_Fixed", "sku", 1, 1, 500),
        ("storefront", "2024-03", "Bundle_Fixed", "title", 1, 2, 600),
        ("storefront", "2024-03", "none", "none", 1, 2, 600),
    ]


def test_sku_pair_requires_minimum_support_of_three_baskets(spark, sources):
    baskets = [
        ["a", "B", "B", "C"],
        ["a", "B", "C"],
        ["a", "B"],
        ["B"],
        ["C"],
        [None, ""],
        ["a", "C"],
    ]
    source_dir = sources(
        store_orders=[{"id": n, "test": n == 6} for n in range(len(baskets))],
        store_order_lines=[
            {"id": 10 * n + position, "order_id": n, "sku": sku}
            for n, skus in enumerate(baskets)
            for position, sku in enumerate(skus)
        ],
    )
    assert collect_sorted_rows(queries.sku_pair_affinity(spark, source_dir)) == [
        ("B", "a", 3, 4, 3, 0.75, pytest.approx(1.25))
    ]


def test_discount_redemption_is_attributed_to_latest_started_price_rule(spark, sources):
    def make_rule(rule_id, start_day, **overrides):
        return {
            "id": rule_id,
            "starts_at": NOON + timedelta(start_day),
            "discount_codes": [{"code": "Save"}],
            **overrides,
        }

    def make_order(order_id, day, amount=1):
        codes = [{"code": "SAVE", "amount": amount}] * 2
        created_at = NOON + timedelta(day)
        return {
            "id": order_id,
            "customer_id": order_id or None,
            "created_at": created_at,
            "discount_codes": codes,
        }

    source_dir = sources(
        store_price_rules=[
            make_rule(1, 0, ends_at=NOON + timedelta(1)),
            make_rule(2, 0),
            make_rule(3, 5),
        ],
        store_orders=[
            make_order(0, -1),
            make_order(1, 1),
            make_order(2, 2),
            make_order(3, 5),
            make_order(4, 5, amount=0),
        ],
        store_transactions=make_payments(range(5)),
    )
    assert collect_sorted_rows(
        queries.discount_code_performance(spark, source_dir)
    ) == [
        (1, 3, 300, 2, 3, 2, 3000),
        (2, 0, 0, 0, 0, 0, 0),
        (3, 1, 100, 0, 1, 1, 1000),
    ]


def test_party_host_is_most_frequent_host_id_with_lexicographic_tiebreak(
    spark, sources
):
    def make_order(order_id, party_id, host_id):
        attributes = {"PartyID": party_id, "HostID": host_id}
        note_attributes = [
            {"name": name, "order_id": None, "value": value}
            for name, value in attributes.items()
        ]
        return {
            "id": order_id,
            "customer_id": order_id % 2 or None,
            "note_attributes": json.dumps(note_attributes),
        }

    party_host_pairs = [
        ("1", "9"),
        ("1", "10"),
        ("1", ""),
        ("1", ""),
        ("2", "NONE"),
        ("", "9"),
    ]
    orders = [make_order(n, *pair) for n, pair in enumerate(party_host_pairs)]
    orders[0]["tags"] = ["Pop-Up Code"]
    source_dir = sources(store_orders=orders, store_transactions=make_payments([0, 1]))
    parties_df = queries.party_sales(spark, source_dir)
    assert values(
        parties_df,
        "party_id",
        "host_id",
        "order_count",
        "guest_count",
        "reward_orders",
        "net_cents",
    ) == [
        ("1", "10", 4, 1, 1, 2000),
        ("2", None, 1, 0, 0, 0),
    ]


def test_refunds_can_make_member_volume_negative(spark, sources):
    orders = [
        sale(1, 5, member_id=7),
        sale(2, None, member_id=7, price_2=1),
        sale(3, 9),
        refund(4, 1, 2, price_2=3),
    ]
    assert collect_sorted_rows(
        queries.member_period_volume(spark, sources(legacy_orders=orders))
    ) == [(7, MARCH, 2, -200, 300)]


def test_cohort_retention_counts_members_returning_after_inactivity(spark, sources):
    purchases = [
        (1, "202103"),
        (1, "202202"),
        (1, "202202"),
        (2, "202103"),
        (3, "202202"),
    ]
    orders = [
        sale(n, 1, member_id=member_id, bonus_period=period)
        for n, (member_id, period) in enumerate(purchases)
    ]
    assert collect_sorted_rows(
        queries.member_cohort_retention(spark, sources(legacy_orders=orders))
    ) == [
        (MARCH, 0, 2, 2, 200, 1),
        (MARCH, 11, 2, 1, 200, 0.5),
        (date(2022, 2, 1), 0, 1, 1, 100, 1),
    ]


def test_members_with_equal_lifetime_value_have_same_rank(spark, sources):
    orders = [
        sale(1, 5, member_id=1),
        sale(2, 7, member_id=2),
        refund(3, 2, 2),
        sale(4, member_id=3, entry_date=None),
    ]
    assert collect_sorted_rows(
        queries.member_lifetime_value(spark, sources(legacy_orders=orders))
    ) == [
        (1, 1, 0, noon_on_day(0), noon_on_day(0), 0, 500, 1, 4),
        (2, 1, 0, noon_on_day(0), noon_on_day(0), 200, 500, 1, 4),
        (3, 1, 0, None, None, 0, 0, 3, 10),
    ]


def test_reverting_to_previous_status_starts_new_validity_interval(spark, sources):
    status_events = [(0, "C"), (1, None), (2, "C"), (3, "D"), (3, "C")]
    orders = [
        sale(n, day=day, member_id=7, member_status=status)
        for n, (day, status) in enumerate(status_events)
    ]
    assert collect_sorted_rows(
        queries.member_status_history(spark, sources(legacy_orders=orders))
    ) == [
        (7, 1, "C", noon_on_day(0), noon_on_day(3), 2),
        (7, 2, "D", noon_on_day(3), noon_on_day(3), 1),
        (7, 3, "C", noon_on_day(3), None, 1),
    ]


def test_subscription_streak_is_lapsed_if_it_ends_over_a_month_before_latest_order(
    spark, sources
):
    purchases = [
        (1, "2023-12"),
        (1, "2024-01"),
        (1, "2024-01"),
        (1, "2024-03"),
        (2, "2024-02"),
        (None, "2024-09"),
    ]
    orders = [
        {
            "id": n,
            "customer_id": customer_id,
            "created_at": f"{month}-15",
            "tags": ["Subscription Recurring Order"],
        }
        for n, (customer_id, month) in enumerate(purchases)
    ]
    streaks_df = queries.subscription_streaks(
        spark, sources(store_orders=orders, store_transactions=make_payments(range(4)))
    )
    assert collect_sorted_rows(streaks_df) == [
        (1, date(2023, 12, 1), date(2024, 1, 1), 2, 3, 3000, True),
        (1, date(2024, 3, 1), date(2024, 3, 1), 1, 1, 1000, False),
        (2, date(2024, 2, 1), date(2024, 2, 1), 1, 1, 0, False),
    ]
