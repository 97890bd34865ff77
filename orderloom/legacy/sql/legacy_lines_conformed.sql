-- Legacy sale lines with the storefront's price columns.
SELECT order_line_id, order_id, catalog_id, product_name, sku, skuable_type, order_line, bundle_line_id,
       price_cents, quantity_ordered, line_price_cents,
       if(kit_line > 0, line_price_cents - revenue_cents, 0)::DECIMAL(18, 2) AS bundle_discount_cents,
       revenue_cents AS subtotal_cents,
       (revenue_cents - revenue_cents)::DECIMAL(18, 2) AS order_discount_cents,
       revenue_cents AS pre_tax_cents,
       member_status
FROM legacy_priced_goods
LEFT JOIN catalog_skus USING (sku)
WHERE order_source <> 904
