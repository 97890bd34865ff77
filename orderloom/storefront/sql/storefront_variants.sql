-- One row per variant of a live storefront product.
SELECT p.*, raw.tags, v.id AS variant_id, v.title AS variant_title, v.sku
FROM storefront_products p
JOIN store_products raw ON raw.id = p.product_id, unnest(raw.variants) AS listed(v)
WHERE v IS NOT NULL
