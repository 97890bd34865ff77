-- The bundles known to the storefront, the catalog or both.
WITH tagged AS (
    SELECT *, [tag FOR tag IN ['LoyaltyBox', 'Bundle_Fixed', 'Bundle_Custom'] IF tag IN tags][1] AS type_tag
    FROM storefront_variants
    WHERE list_has_any(tags, ['Bundle', 'LoyaltyBox'])
)
SELECT coalesce(c.catalog_id, nullif(regexp_extract(v.catalog_ref, '^ *([0-9]{1,18}) *$', 1), '')::BIGINT)
           AS catalog_id,
       v.product_id, v.variant_id, sku, coalesce(c.title, v.product_title) AS bundle_title, v.product_title,
       v.variant_title, v.product_type, coalesce(v.type_tag, 'Bundle') AS bundle_type,
       if(c.catalog_id IS NULL, 'storefront', 'legacy') AS bundle_source
FROM tagged v
FULL JOIN catalog_products c USING (sku)
WHERE v.type_tag IS NOT NULL OR c.skuable_type = 'Bundle'
