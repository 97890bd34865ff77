-- Bundle purchases per system, month and bundle type.
WITH typed AS (
    SELECT *,
           (SELECT max(bundle_type) FROM bundle_variants_mart WHERE sku = bundle_sku) AS by_sku,
           (SELECT max(bundle_type) FROM bundle_variants_mart WHERE product_title = bundle_name) AS by_title
    FROM bundle_purchases_mart
)
SELECT source, coalesce(strftime(created_at, '%Y-%m'), 'unknown') AS order_month,
       coalesce(by_sku, by_title, 'none') AS bundle_type,
       CASE WHEN by_sku IS NOT NULL THEN 'sku' WHEN by_title IS NOT NULL THEN 'title'
            ELSE 'none' END AS matched_by,
       count(*) AS purchase_count, coalesce(sum(quantity_ordered), 0)::BIGINT AS units,
       coalesce(sum(pre_tax_cents), 0)::BIGINT AS pre_tax_cents
FROM typed
GROUP BY ALL
