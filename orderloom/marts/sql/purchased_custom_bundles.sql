-- One row per distinct bundle that a buyer put together, whatever its order.
WITH stated AS (
    SELECT order_id, properties[1].value AS name, replace(properties[2].value, '$', '') AS price,
           properties[4].value AS quantity, properties[5].value AS skus
    FROM store_order_lines
    WHERE id IN (SELECT order_line_id FROM storefront_line_classes)
)
SELECT DISTINCT order_id, name AS bundle_name,
       (100 * round(try_cast(price AS DECIMAL(36, 22)), 2))::BIGINT AS price_cents,
       nullif(regexp_extract(quantity, '^ *([0-9]{1,6}) *$', 1), '')::INTEGER AS quantity_ordered,
       price_cents * quantity_ordered AS pre_tax_cents,
       list_sort(string_split(skus, ',')) AS product_skus
FROM stated
WHERE regexp_full_match(price, ' *-?[0-9]{1,9}([.][0-9]+)? *')
