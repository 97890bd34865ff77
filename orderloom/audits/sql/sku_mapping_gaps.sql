-- The skus sold in either system that the catalog cannot explain.
WITH sold(source, sku, dollars) AS (
    SELECT 'storefront', coalesce(sku, ''), quantity * price FROM store_order_lines
    UNION ALL
    SELECT 'legacy', coalesce(item_code, ''), quantity_ordered * price_1
    FROM legacy_order_lines
    WHERE NOT is_deleted AND coalesce(item_code, '') NOT IN ('Discount', 'HOSTCREDIT')
)
SELECT source, sku, count(*) AS line_count, coalesce(100 * sum(dollars), 0)::BIGINT AS gross_cents,
       CASE WHEN trim(sku, ' ') = '' THEN 'blank'
            WHEN trim(sku, ' ') IN (SELECT sku FROM catalog_products) THEN 'padded'
            WHEN sku IN (SELECT sku FROM catalog_skus) THEN 'no_product'
            ELSE 'unknown' END AS finding
FROM sold
ANTI JOIN catalog_products USING (sku)
GROUP BY source, sku
