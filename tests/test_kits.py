"""Example-based tests for legacy kit allocation, run with both the windowed and split execution plans."""

from decimal import Decimal

import pytest

from orderloom.legacy.queries import (
    legacy_kit_allocation,
    legacy_line_refunds,
    legacy_lines_conformed,
)
from orderloom.operators.groups import MAX_GROUP_ROWS_SETTING
from orderloom.session import session_settings
from tests.support.rows import write_sources

CATALOG = [
    {
        "sku": "KIT",
        "skuable_type": "Bundle",
        "entry": {"name": "Starter Kit", "price": 30},
    },
    {"sku": "2836", "skuable_type": "Bundle"},
    {"sku": "0", "skuable_type": "Bundle"},
    {"sku": "A", "entry": {"price": 15}},
    {"sku": "B", "entry": {"price": 20}},
    {"sku": "GIFT", "entry": {"name": "Spring Perk Pack", "price": 5}},
]


def head(sku="KIT", price=25, **overrides):
    return {"item_code": sku, "price_1": price, "flag_2": "M", **overrides}


def part(kit_line, sku, **overrides):
    return {"item_code": sku, "kit_line": kit_line, **overrides}


ORDERS = {
    "plain": (
        {},
        [
            head(),
            part(1, "A"),
            part(2, "B"),
            {"item_code": "A", "price_1": 14},
            {"item_code": "Discount"},
        ],
    ),
    "twice": ({}, [head(), part(1, "A"), head(price=50), part(1, "A")]),
    "stray": ({}, [head(), part(1, "A"), {"item_code": "A"}, part(2, "B")]),
    "other_promo": ({}, [head(), part(1, "A"), part(2, "B", promo_id="7")]),
    "unknown_part": ({}, [head(), part(1, "A"), part(2, "?")]),
    "head_after": ({}, [head(), {"item_code": "A"}, part(1, "A"), head(price=50)]),
    "special": ({}, [head("2836", price=40), head("0"), part(1, "A")]),
    "giveaway": ({}, [head(price=20), part(1, "A"), part(2, "GIFT")]),
    "early": ({"bonus_period": "201912"}, [head(), part(1, "A")]),
    "unflagged_sale": ({}, [head(flag_2="N"), part(1, "A")]),
    "unflagged_refund": (
        {"order_source": 904, "original_order": 77},
        [head(flag_2="N"), part(1, "A")],
    ),
    "tied_heads": (
        {},
        [head(), head(flag_2="N", order_line=1), part(1, "A", order_line=2)],
    ),
}
ORDER_NAMES = list(ORDERS)


@pytest.fixture(scope="module", params=["100000", "1"], ids=["windowed", "split"])
def column(request, spark, tmp_path_factory):
    """Return a function that looks up one column of a job's output for an order, keyed by line number."""
    source_dir = write_sources(
        tmp_path_factory.mktemp("kits"),
        catalog_skus=CATALOG,
        legacy_orders=[
            {"order_number": number, **header}
            for number, (header, _) in enumerate(ORDERS.values())
        ],
        legacy_order_lines=[
            {
                "id": 10 * number + position,
                "order_number": number,
                "order_line": position,
                **line,
            }
            for number, (_, lines) in enumerate(ORDERS.values())
            for position, line in enumerate(lines, start=1)
        ],
    )
    jobs = (legacy_kit_allocation, legacy_lines_conformed, legacy_line_refunds)
    with session_settings(spark, {MAX_GROUP_ROWS_SETTING: request.param}):
        results = {job: job(spark, source_dir).collect() for job in jobs}

    def get_values_by_line(job, order_name, column_name):
        return {
            row.order_line: row[column_name]
            for row in results[job]
            if row.order_line_id // 10 == ORDER_NAMES.index(order_name)
        }

    return get_values_by_line


def test_kit_price_is_prorated_by_list_price(column):
    assert column(legacy_kit_allocation, "plain", "kit_sum_cents") == {
        1: None,
        2: 3500,
        3: 3500,
    }
    assert column(legacy_kit_allocation, "plain", "share") == {
        1: None,
        2: Decimal("0.43"),
        3: Decimal("0.57"),
    }


def test_conformed_lines_report_revenue_excluding_kit_heads_and_accounting_lines(
    column,
):
    revenue = column(legacy_lines_conformed, "plain", "pre_tax_cents")
    assert revenue == {2: Decimal("1071.43"), 3: Decimal("1428.57"), 4: 1400}
    assert column(legacy_lines_conformed, "plain", "bundle_line_id") == {
        2: 1,
        3: 1,
        4: None,
    }


def test_repeated_kits_share_denominator_but_keep_own_prices(column):
    assert column(legacy_kit_allocation, "twice", "allocated_cents") == {
        1: None,
        2: 1250,
        3: None,
        4: 2500,
    }


def test_out_of_sequence_component_dilutes_shares_and_has_null_revenue(column):
    assert column(legacy_lines_conformed, "stray", "pre_tax_cents") == {
        2: Decimal("1071.43"),
        3: 0,
        4: None,
    }


def test_component_with_different_promotion_is_excluded_from_kit(column):
    assert column(legacy_kit_allocation, "other_promo", "allocated_cents") == {
        1: None,
        2: 2500,
    }


def test_component_without_list_price_is_allocated_zero(column):
    assert column(legacy_kit_allocation, "unknown_part", "allocated_cents") == {
        1: None,
        2: 2500,
        3: 0,
    }


def test_later_kit_head_prices_component_but_is_not_its_parent(column):
    assert column(legacy_kit_allocation, "head_after", "allocated_cents")[3] == 5000
    assert column(legacy_lines_conformed, "head_after", "pre_tax_cents")[3] is None


def test_self_contained_kits_keep_price_and_placeholders_are_allocated_zero(column):
    assert column(legacy_kit_allocation, "special", "allocated_cents") == {
        1: 4000,
        2: 0,
        3: 0,
    }


def test_giveaway_has_zero_line_price_but_receives_allocation(column):
    assert column(legacy_kit_allocation, "giveaway", "line_price_cents") == {
        1: 2000,
        2: 1500,
        3: 0,
    }
    assert column(legacy_kit_allocation, "giveaway", "allocated_cents") == {
        1: None,
        2: 1500,
        3: 500,
    }


def test_components_before_2020_are_not_allocated(column):
    assert column(legacy_kit_allocation, "early", "sku") == {1: "KIT"}
    assert column(legacy_lines_conformed, "early", "pre_tax_cents") == {2: None}


def test_only_sales_require_flagged_kit_head(column):
    assert column(legacy_lines_conformed, "unflagged_sale", "pre_tax_cents") == {
        1: 2500,
        2: None,
    }
    assert column(legacy_line_refunds, "unflagged_refund", "pre_tax_refund_cents") == {
        1: 2500,
        2: 2500,
    }
    assert column(legacy_line_refunds, "unflagged_refund", "order_id") == {1: 77, 2: 77}


def test_flagged_kit_head_takes_precedence_over_unflagged_on_same_line(column):
    assert (
        column(legacy_lines_conformed, "tied_heads", "bundle_line_id")[2]
        == 10 * ORDER_NAMES.index("tied_heads") + 1
    )
    assert column(legacy_lines_conformed, "tied_heads", "pre_tax_cents")[2] == 2500
