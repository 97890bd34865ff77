-- The discounts given on the earlier-generation orders.
WITH given AS (
    SELECT 'storefront' AS source, id AS order_id, item.code_index, item.code AS discount_code,
           item.code_type, (100 * item.amount)::BIGINT AS cents
    FROM store_orders, unnest(discount_codes) AS listed(item)
    UNION ALL BY NAME
    SELECT 'legacy' AS source, order_id, product_name AS discount_name, -retail_cents AS cents
    FROM legacy_lines_staged
    WHERE sku = 'Discount'
)
SELECT DISTINCT source, order_id, code_index, discount_code, discount_name, code_type,
       cents AS discount_cents, member_status, created_at
FROM given
JOIN orders_mart_v1 USING (source, order_id)
WHERE cents > 0
