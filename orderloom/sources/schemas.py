"""Declared schemas of the raw tables.

Amounts are in dollars. Timestamps are timezone-naive: UTC in ``store_*`` tables and local wall-clock time
in ``legacy_*`` tables. ``synced_at`` is the row's arrival time. Transactions, metafields and legacy members
may contain duplicates, redelivered unchanged; in the other tables the first column is a unique key.
"""

_MONEY = "decimal(12,2)"
_TAX_LINES = f"array<struct<title: string, price: {_MONEY}>>"
_ORDER_ADDRESS = """struct<
    first_name: string, last_name: string, name: string, address_1: string, address_2: string,
    city: string, province_code: string, zip: string, latitude: double, longitude: double>"""

SCHEMAS = {
    "legacy_orders": f"""
        order_number bigint, member_id bigint, original_order bigint, order_source int, order_status int,
        order_type string, bonus_period string, entry_date date, entry_time int, post_date date,
        post_time int, price_1 {_MONEY}, price_2 {_MONEY}, price_3 {_MONEY}, price_4 {_MONEY},
        discount_amount {_MONEY}, sales_tax {_MONEY}, freight_amount {_MONEY}, total_invoice {_MONEY},
        member_status string, member_rank int, discount_percent decimal(12,2), country_code string,
        currency_code string, language_code string, email_address string,
        ship_to struct<
            name: string, address_1: string, address_2: string, city: string, state: string, zip: string,
            country: string, phone: string>,
        last_update_time timestamp_ntz, is_deleted boolean, synced_at timestamp_ntz""",
    "legacy_order_lines": f"""
        id bigint, order_number bigint, order_line int, kit_line int, item_code string, item_name_1 string,
        flag_2 string, promo_id string, sales_category string, sales_price {_MONEY}, price_1 {_MONEY},
        price_2 {_MONEY}, price_3 {_MONEY}, price_4 {_MONEY}, taxable_price {_MONEY}, quantity_ordered int,
        quantity_returned int, quantity_shipped int, last_update_time timestamp_ntz, is_deleted boolean,
        synced_at timestamp_ntz""",
    "legacy_members": """
        member_id bigint, sponsor_id bigint, member_name string, email_address string, member_status string,
        synced_at timestamp_ntz""",
    "catalog_skus": f"""
        sku string, sku_id bigint, skuable_type string, skuable_id bigint,
        entry struct<
            name: string, price: {_MONEY}, pv: {_MONEY}, bundle_value: {_MONEY}, status_id: int,
            status: string, category_id: int, category_name: string, sub_category_id: int,
            sub_category_name: string, seasonality: string, collection: string, style_id: int, style: string,
            length_id: int, length: string, shape_id: int, shape: string, design: string, volume_id: int,
            volume: string, finish: string, component: boolean>,
        synced_at timestamp_ntz""",
    "store_orders": f"""
        id bigint, order_number bigint, customer_id bigint, user_id bigint, checkout_id bigint,
        app_id bigint, created_at timestamp_ntz, processed_at timestamp_ntz, updated_at timestamp_ntz,
        cancelled_at timestamp_ntz, cancel_reason string, financial_status string, fulfillment_status string,
        test boolean, note string, note_attributes string, token string, cart_token string,
        checkout_token string, referring_site string, landing_site_base_url string, browser_ip string,
        user_agent string, buyer_accepts_marketing boolean,
        shipping_address {_ORDER_ADDRESS},
        billing_address {_ORDER_ADDRESS},
        tags array<string>,
        discount_codes array<struct<code_index: int, code: string, code_type: string, amount: {_MONEY}>>,
        discount_applications array<struct<
            application_index: int, title: string, target_selection: string, target_type: string,
            allocation_method: string>>,
        shipping_lines array<struct<discounted_price: {_MONEY}, tax_lines: {_TAX_LINES}>>,
        is_deleted boolean, synced_at timestamp_ntz""",
    "store_order_lines": f"""
        id bigint, order_id bigint, line_index int, product_id bigint, variant_id bigint, sku string,
        title string, variant_title string, price {_MONEY}, quantity int, fulfillable_quantity int,
        total_discount {_MONEY}, pre_tax_price {_MONEY}, gift_card boolean,
        properties array<struct<name: string, value: string>>,
        discount_allocations array<struct<application_index: int, amount: {_MONEY}>>,
        tax_lines {_TAX_LINES},
        synced_at timestamp_ntz""",
    "store_transactions": f"""
        id bigint, order_id bigint, refund_id bigint, kind string, status string, gateway string,
        amount {_MONEY}, test boolean, created_at timestamp_ntz, processed_at timestamp_ntz,
        synced_at timestamp_ntz""",
    "store_refunds": f"""
        id bigint, order_id bigint, created_at timestamp_ntz, processed_at timestamp_ntz, note string,
        restock boolean,
        line_refunds array<struct<
            order_line_id: bigint, restock_type: string, quantity: int, subtotal: {_MONEY},
            total_tax: {_MONEY}>>,
        adjustments array<struct<kind: string, amount: {_MONEY}, tax_amount: {_MONEY}>>,
        synced_at timestamp_ntz""",
    "store_customers": """
        id bigint, email string, first_name string, last_name string, phone string, note string,
        verified_email boolean, consent_state string, consent_opt_in_level string,
        consent_updated_at timestamp_ntz, metafield string, tags array<string>,
        addresses array<struct<
            address_1: string, address_2: string, city: string, province_code: string, country_code: string,
            zip: string, latitude: double, longitude: double, is_default: boolean>>,
        created_at timestamp_ntz, updated_at timestamp_ntz, is_deleted boolean, synced_at timestamp_ntz""",
    "store_metafields": """
        id bigint, owner_id bigint, owner_resource string, meta_key string, meta_value string,
        updated_at timestamp_ntz, synced_at timestamp_ntz""",
    "store_products": """
        id bigint, title string, product_type string, status string, created_at timestamp_ntz,
        updated_at timestamp_ntz, published_at timestamp_ntz, tags array<string>,
        variants array<struct<id: bigint, title: string, sku: string>>,
        is_deleted boolean, synced_at timestamp_ntz""",
    "store_price_rules": f"""
        id bigint, title string, created_at timestamp_ntz, starts_at timestamp_ntz, ends_at timestamp_ntz,
        target_type string, target_selection string, allocation_method string, value_type string,
        rule_value decimal(12,2), prerequisite_subtotal_range {_MONEY}, prerequisite_quantity_range int,
        prerequisite_shipping_price_range {_MONEY},
        discount_codes array<struct<id: bigint, code: string, usage_count: int>>,
        synced_at timestamp_ntz""",
}
