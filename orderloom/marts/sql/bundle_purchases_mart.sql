-- Kits, bundles and boxes bought on the current orders.
SELECT *
FROM bundle_purchases_mart_v1
SEMI JOIN orders_mart USING (source, order_id)
