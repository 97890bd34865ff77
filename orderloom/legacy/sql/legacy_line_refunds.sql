-- Refunded legacy lines under their original sale.
SELECT order_line_id, original_order AS order_id, catalog_id, product_name, sku, order_line, bundle_line_id,
       price_cents AS refund_price_cents, quantity_ordered AS refund_quantity, quantity_returned,
       line_price_cents, revenue_cents AS pre_tax_refund_cents
FROM legacy_priced_goods
WHERE order_source = 904
