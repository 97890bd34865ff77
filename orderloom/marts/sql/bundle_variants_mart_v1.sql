-- The earlier-generation bundle table.
SELECT * EXCLUDE (product_type)
FROM bundle_variants_mart
