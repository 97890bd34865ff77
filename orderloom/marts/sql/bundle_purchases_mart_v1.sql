-- Kits, bundles and boxes bought on the earlier-generation orders.
WITH purchases AS (
    SELECT 'legacy' AS source, * FROM purchased_kits
    UNION ALL BY NAME
    SELECT 'storefront' AS source, * FROM purchased_boxes
    UNION ALL BY NAME
    SELECT 'storefront' AS source, * FROM purchased_custom_bundles
    UNION ALL BY NAME
    SELECT source, order_id, order_line_id AS bundle_line_id, sku AS bundle_sku, product_name AS bundle_name,
           price_cents, quantity_ordered, round(pre_tax_cents)::BIGINT AS pre_tax_cents
    FROM order_lines_mart_v1 l
    WHERE l.skuable_type = 'Bundle' AND l.bundle_line_id IS NULL
)
SELECT DISTINCT p.*, o.member_status, o.created_at
FROM purchases p
JOIN orders_mart_v1 o ON o.source = p.source AND o.order_id = p.order_id
