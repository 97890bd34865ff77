-- The lines of the earlier-generation orders.
WITH stacked AS (
    SELECT 'storefront' AS source, * FROM storefront_lines_conformed
    UNION ALL BY NAME
    SELECT 'legacy' AS source, * FROM legacy_lines_conformed
)
SELECT source, order_line_id, order_id, order_number, product_id, catalog_id, variant_id, product_name,
       variant_name, sku, order_line, skuable_type, bundle_type, product_tag, bundle_line_id, price_cents,
       quantity_ordered, line_price_cents, bundle_discount_cents, stacked.subtotal_cents,
       order_discount_cents, pre_tax_cents, fulfillable_quantity, gift_card
FROM stacked
JOIN orders_mart_v1 USING (source, order_id)
