-- The refunded lines of both systems.
SELECT 'storefront' AS source, order_id, order_line_id, refund_id, sku, product_id, product_name,
       restock_type, refund_price_cents, refund_quantity, refund_tax_cents,
       pre_tax_refund_cents::DECIMAL(18, 2) AS pre_tax_refund_cents, bundle_line_id
FROM storefront_line_refunds
UNION ALL BY NAME
SELECT 'legacy' AS source, order_id, order_line_id, sku, catalog_id AS product_id, product_name,
       refund_price_cents, refund_quantity, pre_tax_refund_cents, bundle_line_id
FROM legacy_line_refunds
