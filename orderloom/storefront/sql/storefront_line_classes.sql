-- Storefront lines as products or bundles, without the loyalty boxes themselves.
SELECT l.id AS order_line_id, l.order_id, l.product_id, l.variant_id, l.sku,
       CASE WHEN bool_or(p.product_id = l.product_id) THEN 'Product'
            WHEN bool_or(b.product_id = l.product_id) THEN 'Bundle' END AS skuable_type,
       coalesce(max(p.catalog_id) FILTER (p.product_id = l.product_id),
                max(b.catalog_id) FILTER (b.product_id = l.product_id)) AS catalog_id,
       max(b.bundle_type) AS bundle_type,
       max(p.product_tag) AS product_tag,
       (100 * l.price)::BIGINT AS price_cents,
       (100 * l.price)::BIGINT * l.quantity AS line_price_cents
FROM store_order_lines l
LEFT JOIN product_variants_mart p ON p.sku = l.sku AND p.variant_id = l.variant_id
LEFT JOIN bundle_variants_mart b ON b.sku = l.sku AND b.variant_id = l.variant_id
GROUP BY ALL
HAVING max(b.bundle_type) IS DISTINCT FROM 'LoyaltyBox'
