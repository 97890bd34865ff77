-- Live storefront products with the catalog id and sub-category from their metafields.
SELECT p.id AS product_id, p.title AS product_title, p.product_type, p.status, p.created_at, p.updated_at,
       p.published_at,
       max(m.meta_value) FILTER (m.meta_key = 'catalog_id') AS catalog_ref,
       max(m.meta_value) FILTER (m.meta_key = 'product_sub_category') AS sub_category_name
FROM store_products p
LEFT JOIN store_metafields m ON m.owner_id = p.id AND m.owner_resource IN ('product', 'PRODUCT')
WHERE NOT p.is_deleted
GROUP BY ALL
