-- The pairs of skus that share at least three storefront orders.
WITH baskets AS (
    SELECT order_id, sku, count(*) OVER (PARTITION BY sku) AS sku_orders
    FROM store_order_lines
    WHERE sku <> '' AND order_id IN (SELECT id FROM store_orders WHERE NOT is_deleted AND test IS NOT TRUE)
    GROUP BY order_id, sku
),
pairs AS (
    SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS pair_orders, a.sku_orders AS orders_a,
           b.sku_orders AS orders_b
    FROM baskets a
    JOIN baskets b ON a.order_id = b.order_id AND a.sku < b.sku
    GROUP BY ALL
)
SELECT *, pair_orders / orders_a AS confidence,
       pair_orders * (SELECT count(DISTINCT order_id) FROM baskets) / (orders_a * orders_b) AS lift
FROM pairs
WHERE pair_orders >= 3
