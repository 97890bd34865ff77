-- Catalog products and bundles by sku; bundles have no product attributes.
SELECT sku, skuable_id AS catalog_id, skuable_type, entry.name AS title, entry.category_id,
       entry.category_name, entry.sub_category_id, entry.sub_category_name, entry.seasonality,
       entry.collection, entry.style_id, entry.style, entry.length_id, entry.length, entry.shape_id,
       entry.shape, entry.design, entry.volume_id, entry.volume, entry.status_id, entry.status, entry.price,
       entry.pv, entry.component, entry.finish
FROM catalog_skus
WHERE skuable_type = 'Product' AND entry IS NOT NULL
UNION ALL BY NAME
SELECT sku, skuable_id AS catalog_id, skuable_type, entry.name AS title, entry.status_id, entry.price,
       entry.pv, entry.bundle_value
FROM catalog_skus
WHERE skuable_type = 'Bundle' AND entry IS NOT NULL
