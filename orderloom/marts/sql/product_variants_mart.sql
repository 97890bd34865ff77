-- Catalog products with their storefront variants, without bundles.
WITH singles AS (
    SELECT *, CASE WHEN list_contains(tags, 'bogos-gift') THEN 'bogos-gift' END AS product_tag
    FROM storefront_variants
    ANTI JOIN bundle_variants_mart USING (product_id)
)
SELECT c.catalog_id, v.product_id, v.variant_id, c.sku,
       if(v.product_tag IS NULL AND c.title IS NOT NULL, c.title, v.product_title) AS product_title,
       v.variant_title, v.product_tag,
       c.* EXCLUDE (sku, catalog_id, skuable_type, title, finish, bundle_value)
           REPLACE (coalesce(c.category_name, v.product_type) AS category_name)
FROM catalog_products c
LEFT JOIN singles v ON v.sku = c.sku
WHERE c.skuable_type = 'Product'
