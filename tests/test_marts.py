"""Tests for the product, member, discount, reward and purchase marts. All personal data is synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest

from orderloom.marts import queries
from orderloom.plans.views import V1Views, Views
from tests.support.comparison import values
from tests.support.rows import NOON, write_sources


def product(product_id, tags, *skus, **overrides):
    variants = [{"id": 10 * product_id + i, "sku": sku} for i, sku in enumerate(skus)]
    attributes = {"title": f"Store {product_id}", "product_type": "Type", **overrides}
    return {"id": product_id, "tags": tags, "variants": variants, **attributes}


def metafield(owner_id, key, value, **overrides):
    return {
        "id": hash((owner_id, key, value)),
        "owner_id": owner_id,
        "meta_key": key,
        "meta_value": value,
        **overrides,
    }


@pytest.fixture(scope="module")
def products(spark, tmp_path_factory):
    catalog = [
        ("B1", "Bundle", "Cat B1"),
        ("B2", "Bundle", None),
        ("P1", "Product", "Cat P1"),
        ("P2", "Product", None),
    ]
    source_dir = write_sources(
        tmp_path_factory.mktemp("products"),
        catalog_skus=[
            {
                "sku": sku,
                "skuable_id": 100 + n,
                "skuable_type": sku_type,
                "entry": {"name": name},
            }
            for n, (sku, sku_type, name) in enumerate(
                [*catalog, ("P3", "Product", "Cat P3")]
            )
        ],
        store_products=[
            product(
                1, ["Bundle_Custom", "Bundle", "Bundle_Fixed", "Bundle"], "B1", "P3"
            ),
            product(2, ["LoyaltyBox"], None),
            product(3, ["Bundle"], "untyped"),
            product(4, ["bogos-gift", "bogos-gift"], "P1"),
            product(5, None, "P1", "P2", "unknown"),
            product(6, None, "P3", is_deleted=None),
        ],
        store_metafields=[metafield(2, "catalog_id", " 77 ", owner_resource="PRODUCT")],
    )
    return Views.read(spark, source_dir)


def test_bundle_variants_include_both_source_systems(products):
    columns = (
        "sku",
        "catalog_id",
        "product_id",
        "bundle_title",
        "bundle_type",
        "bundle_source",
    )
    assert values(products.bundle_variants, *columns) == [
        ("B1", 100, 1, "Cat B1", "Bundle_Fixed", "legacy"),
        ("B2", 101, None, None, "Bundle", "legacy"),
        ("P3", 104, 1, "Cat P3", "Bundle_Fixed", "legacy"),
        (None, 77, 2, "Store 2", "LoyaltyBox", "storefront"),
    ]


def test_products_exclude_deleted_and_bundle_variants(products):
    assert values(
        products.product_variants,
        "sku",
        "variant_id",
        "product_title",
        "product_tag",
        "category_name",
    ) == [
        ("P1", 40, "Store 4", "bogos-gift", "Type"),
        ("P1", 50, "Cat P1", None, "Type"),
        ("P2", 51, "Store 5", None, "Type"),
        ("P3", None, "Cat P3", None, None),
    ]


def test_customer_metafields_override_legacy_values_even_if_invalid(spark, sources):
    fields = [
        (1, "LegacyID", " 9"),
        (2, "LegacyID", "10"),
        (2, "LegacyID", "9"),
        (3, "LegacyID", "n/a"),
    ]
    fields += [
        (2, "MentorID", "n/a"),
        (2, "distributor_status", ""),
        (3, "MentorID", "4"),
    ]
    source_dir = sources(
        store_customers=[
            {"id": 1},
            {"id": 2},
            {"id": 3},
            {"id": 4, "is_deleted": True},
        ],
        store_metafields=[metafield(*field) for field in fields],
        legacy_members=[
            {
                "member_id": n,
                "sponsor_id": 1,
                "member_status": "D",
                "member_name": "Nine",
            }
            for n in (9, 9, 10)
        ],
    )
    members = Views.read(spark, source_dir).members
    assert values(
        members,
        "customer_id",
        "member_id",
        "sponsor_id",
        "member_status",
        "member_name",
    ) == [
        (1, 9, 1, "D", "Nine"),
        (2, 9, None, "", "Nine"),
        (3, None, 4, None, None),
    ]
    assert set(members.columns) - set(
        V1Views.read(spark, source_dir).members.columns
    ) == {"phone"}


def test_discount_codes_inherit_price_rule_terms(spark, sources):
    code = {"id": 7, "code": "save"}
    rules = [
        {"id": 1, "rule_value": -12.5, "discount_codes": [code, None, code]},
        {"id": 2, "discount_codes": [code]},
        {"id": 3},
    ]
    discount_info = Views.read(spark, sources(store_price_rules=rules)).discount_info
    assert values(
        discount_info, "price_rule_id", "discount_code", "value_cents", "starts_at"
    ) == [
        (1, "save", -1250, NOON),
        (1, "save", -1250, NOON),
        (2, "save", None, NOON),
    ]


@pytest.fixture(scope="module")
def rewards_dir(spark, tmp_path_factory):
    """Write a processed order (1) and an unprocessed order (2) per system, plus a storefront test order (3)."""
    codes = [
        ("POP-A", 5),
        ("POP-A", 5),
        ("POP-B", 5),
        ("GIFTS-1", 1),
        ("pop-1", 2),
        ("POP-FREE", 0),
        (None, 3),
    ]
    lines = [(1, "Discount", -4)] * 2 + [
        (1, "Discount", 4),
        (1, "HOSTCREDIT", None),
        (2, "HOSTCREDIT", -9),
    ]
    return write_sources(
        tmp_path_factory.mktemp("rewards"),
        store_orders=[
            {
                "id": 1,
                "discount_codes": [
                    {"code": code, "amount": amount} for code, amount in codes
                ],
            },
            {
                "id": 2,
                "discount_codes": [{"code": "POP", "amount": 6}],
                "fulfillment_status": "unfulfilled",
            },
            {
                "id": 3,
                "discount_codes": [{"code": "POP", "amount": 7}],
                "test": True,
                "financial_status": "paid",
            },
        ],
        store_order_lines=[
            {"id": 30, "order_id": 3, "properties": [{"value": "Set"}, {"value": "$2"}]}
        ],
        store_transactions=[
            {
                "id": n,
                "order_id": n,
                "gateway": "gift_card",
                "amount": 2.5,
                "status": "failure",
            }
            for n in (1, 1, 2, 3)
        ],
        legacy_orders=[
            {"order_number": 1, "member_id": 8, "member_status": "D"},
            {"order_number": 2, "order_status": 9},
        ],
        legacy_order_lines=[
            {
                "id": n,
                "order_number": order,
                "order_line": n,
                "item_code": sku,
                "price_1": price,
                "quantity_ordered": 3,
            }
            for n, (order, sku, price) in enumerate(lines + [(1, "HOSTCREDIT", -2)] * 2)
        ],
    )


def test_positive_discounts_are_deduplicated(spark, rewards_dir):
    discounts = Views.read(spark, rewards_dir).order_discounts
    assert values(
        discounts, "source", "order_id", "discount_code", "discount_cents"
    ) == [
        ("legacy", 1, None, 400),
        ("storefront", 1, "GIFTS-1", 100),
        ("storefront", 1, "POP-A", 500),
        ("storefront", 1, "POP-B", 500),
        ("storefront", 1, "pop-1", 200),
        ("storefront", 1, None, 300),
        ("storefront", 2, "POP", 600),
    ]


def test_credit_views_preserve_duplicates_for_processed_orders(spark, rewards_dir):
    legacy_credits = queries.legacy_reward_credits(spark, rewards_dir)
    assert values(legacy_credits, "credit_cents", "member_id") == [
        (200, 8),
        (200, 8),
        (None, 8),
    ]
    store_credits = queries.storefront_reward_credits(spark, rewards_dir)
    assert (
        values(store_credits, "order_id", "credit_cents", "created_at")
        == [(1, 500, datetime(2024, 3, 15, 6))] * 2
    )
    gift_cards = queries.gift_card_uses(spark, rewards_dir)
    assert values(gift_cards, "transaction_id", "credit_amount", "created_at") == [
        (1, Decimal("2.50"), NOON)
    ]


def test_reward_mart_removes_duplicates(spark, rewards_dir):
    assert values(
        Views.read(spark, rewards_dir).reward_credits,
        "source",
        "order_id",
        "credit_cents",
    ) == [
        ("legacy", 1, 200),
        ("legacy", 1, None),
        ("storefront", 1, 100),
        ("storefront", 1, 500),
        ("storefront", 2, 600),
    ]


def test_v1_views_include_test_orders_and_mix_currency_units(spark, rewards_dir):
    views = V1Views.read(spark, rewards_dir)
    assert values(
        views.processed_orders,
        "source",
        "order_id",
        "shipping_tax_cents",
        "discount_refund_cents",
    ) == [
        ("legacy", 1, None, 0),
        ("legacy", 2, None, 0),
        ("storefront", 3, 0, None),
    ]
    assert (
        values(views.order_lines, "order_line_id") == [30]
        and "member_status" not in views.order_lines.columns
    )
    assert values(views.order_discounts.filter("order_id = 3"), "discount_cents") == [
        700
    ]
    assert values(views.bundle_purchases, "order_id", "bundle_name", "price_cents") == [
        (3, "Set", 200)
    ]
    assert values(views.reward_credits, "source", "credit_amount", "member_status") == [
        ("legacy", 200, "D"),
        ("legacy", 200, "D"),
        ("legacy", None, "D"),
        ("storefront", Decimal("2.50"), None),
    ]


PURCHASE_COLUMNS = (
    "bundle_line_id",
    "bundle_sku",
    "price_cents",
    "quantity_ordered",
    "pre_tax_cents",
    "product_skus",
)


def test_each_kit_with_components_is_one_purchase(spark, sources):
    kit_header = {
        "item_code": "KIT",
        "flag_2": "M",
        "price_1": 25,
        "quantity_ordered": 2,
    }
    components = [
        {"item_code": sku, "kit_line": n}
        for n, sku in enumerate(["b", "Z", "b"], start=1)
    ]
    source_dir = sources(
        catalog_skus=[{"sku": "KIT", "skuable_type": "Bundle"}],
        legacy_orders=[{"order_number": 1}],
        legacy_order_lines=[
            {"id": n, "order_number": 1, "order_line": n, **line}
            for n, line in enumerate(
                [
                    kit_header,
                    *components,
                    {**kit_header, "price_1": None},
                    components[0],
                    kit_header,
                ]
            )
        ],
    )
    assert values(
        queries.legacy_kit_purchases(spark, source_dir), *PURCHASE_COLUMNS
    ) == [
        (0, "KIT", 2500, 2, 5000, ["Z", "b", "b"]),
        (4, "KIT", None, 2, None, ["b"]),
    ]


def test_lines_are_grouped_by_box_set_and_attributed_to_first_box(spark, sources):
    applications = [
        {"application_index": n, "title": f"Box - {sku}"} for n, sku in enumerate("XY")
    ]
    box_lines = [
        {"id": 1, "sku": "X", "price": 9.5, "pre_tax_price": None},
        {"id": 2, "sku": "Y", "pre_tax_price": 4.49},
    ]
    component_lines = [
        {
            "id": n,
            "sku": sku,
            "discount_allocations": [{"application_index": index} for index in indexes],
        }
        for n, (sku, indexes) in enumerate(
            [("b", [0]), ("a", [0, 0]), ("c", [1, 0]), (None, [1])], start=3
        )
    ]
    source_dir = sources(
        store_orders=[{"id": 1, "discount_applications": applications}],
        store_order_lines=[
            {"order_id": 1, **line} for line in box_lines + component_lines
        ],
    )
    assert values(
        queries.loyalty_box_purchases(spark, source_dir), *PURCHASE_COLUMNS
    ) == [
        (1, "X", 1000, 1, None, ["a", "b"]),
        (1, "X", 1000, 1, None, ["c"]),
        (2, "Y", 0, 1, 400, []),
    ]
