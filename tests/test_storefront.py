"""Example-based tests for storefront pricing and customer attributes."""

from decimal import Decimal

import pytest

from orderloom.marts.queries import custom_bundle_purchases
from orderloom.operators.groups import MAX_GROUP_ROWS_SETTING
from orderloom.session import session_settings
from orderloom.storefront.queries import (
    storefront_customers,
    storefront_line_refunds,
    storefront_lines_conformed,
)
from tests.support.comparison import values

BOX_PRODUCT = {"id": 9, "tags": ["LoyaltyBox"], "variants": [{"id": 90, "sku": "3004"}]}
BOX_DISCOUNT = {"application_index": 0, "title": "Monthly Box - 3004"}
BUNDLE_DISCOUNT = {
    "target_selection": "explicit",
    "target_type": "line_item",
    "allocation_method": "across",
}


def make_box_line(line_id, order_id, price, pre_tax_price):
    variant = {"sku": "3004", "variant_id": 90}
    return {
        "id": line_id,
        "order_id": order_id,
        "price": price,
        "pre_tax_price": pre_tax_price,
        **variant,
    }


def make_content_line(line_id, order_id, price):
    allocation = {"application_index": 0, "amount": price}
    return {
        "id": line_id,
        "order_id": order_id,
        "sku": "A",
        "price": price,
        "discount_allocations": [allocation],
    }


@pytest.mark.parametrize("max_group_rows", ["100000", "1"], ids=["windowed", "split"])
def test_box_prices_are_allocated_to_content_lines(spark, sources, max_group_rows):
    one_box = [
        make_box_line(1, 1, 39.5, 35.49),
        make_content_line(2, 1, 10),
        make_content_line(3, 1, 20),
    ]
    four_boxes = [
        *(make_box_line(line_id, 2, line_id, None) for line_id in (4, 5, 6, 7)),
        make_content_line(8, 2, 1),
    ]
    free_contents = [make_box_line(9, 3, 30, 30), make_content_line(10, 3, 0)]
    source_dir = sources(
        store_products=[BOX_PRODUCT],
        store_orders=[
            {"id": order_id, "discount_applications": [BOX_DISCOUNT]}
            for order_id in (1, 2, 3)
        ],
        store_order_lines=one_box + four_boxes + free_contents,
    )
    with session_settings(spark, {MAX_GROUP_ROWS_SETTING: max_group_rows}):
        storefront_lines_conformed(spark, source_dir)
    lines_df = spark.sql(
        "SELECT *, bundle_properties.bundle_line_id AS boxes FROM storefront_lines_conformed"
    )
    assert values(
        lines_df,
        "order_line_id",
        "boxes",
        "subtotal_cents",
        "pre_tax_cents",
        "order_discount_cents",
    ) == [
        (2, [1], Decimal("1333.33"), Decimal("1166.67"), 167),
        (3, [1], Decimal("2666.67"), Decimal("2333.33"), 333),
        (8, [4, 5, 6, 7], 900, None, None),
        (10, [9], 0, 0, 0),
    ]


def test_multiple_bundle_discounts_are_summed_per_line(spark, sources):
    applications = [
        {"application_index": index, **BUNDLE_DISCOUNT} for index in (0, 0, 1)
    ] + [{"application_index": 2}]
    allocations = [
        {"application_index": index, "amount": 1} for index in (0, 1, 1, 2, 3)
    ]
    source_dir = sources(
        store_orders=[{"id": 1, "discount_applications": applications}],
        store_order_lines=[
            {
                "id": 1,
                "order_id": 1,
                "price": 10,
                "pre_tax_price": 5,
                "discount_allocations": allocations,
            }
        ],
    )
    lines_df = storefront_lines_conformed(spark, source_dir)
    assert values(
        lines_df, "bundle_discount_cents", "subtotal_cents", "order_discount_cents"
    ) == [(300, 700, 200)]


def test_refunds_without_matching_order_line_are_retained(spark, sources):
    line_refunds = [
        {"order_line_id": line_id, "quantity": 2, "subtotal": 10} for line_id in (1, 2)
    ]
    source_dir = sources(
        store_order_lines=[{"id": 1, "order_id": 5, "sku": "A"}],
        store_refunds=[{"id": 1, "order_id": 6, "line_refunds": [*line_refunds, None]}],
    )
    line_refunds_df = storefront_line_refunds(spark, source_dir)
    refunds = values(
        line_refunds_df, "order_id", "refund_price_cents", "pre_tax_refund_cents"
    )
    assert refunds == [(5, 1000, 2000), (None, 1000, 2000)]


def test_custom_bundle_lines_are_deduplicated_to_one_purchase(spark, sources):
    def make_line(line_id, *property_values):
        return {
            "id": line_id,
            "order_id": 1,
            "properties": [{"value": value} for value in property_values],
        }

    lines = [
        make_line(1, "Trio", "$39.505", "r1", "2", "B,A"),
        make_line(2, "Trio", " 39.51", "r2", " 2", "A,B"),
        make_line(3, "Gift wrap"),
    ]
    purchases_df = custom_bundle_purchases(
        spark, sources(store_orders=[{"id": 1}], store_order_lines=lines)
    )
    assert values(purchases_df, *purchases_df.columns) == [
        (1, "Trio", 3951, 2, 7902, ["A", "B"])
    ]


def test_customer_attributes(spark, sources):
    addresses = [
        {"city": "First"},
        {"city": "Second", "is_default": True},
        {"city": "Third", "is_default": True},
    ]
    metafields = [("customer", "10"), ("CUSTOMER", "9"), ("Customer", "99")]
    source_dir = sources(
        store_customers=[
            {
                "id": 1,
                "tags": ["Partner_Site: north", "site: east"],
                "addresses": addresses,
            }
        ],
        store_metafields=[
            {
                "id": metafield_id,
                "owner_id": 1,
                "owner_resource": owner,
                "meta_key": "LegacyID",
                "meta_value": value,
            }
            for metafield_id, (owner, value) in enumerate(metafields)
        ],
    )
    customers_df = storefront_customers(spark, source_dir)
    assert values(customers_df, "member_ref", "site", "partner_site", "city") == [
        ("9", "north", "north", "Second")
    ]
