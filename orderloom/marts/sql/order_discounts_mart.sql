-- The discounts given on the current orders.
SELECT *
FROM order_discounts_mart_v1
SEMI JOIN orders_mart USING (source, order_id)
