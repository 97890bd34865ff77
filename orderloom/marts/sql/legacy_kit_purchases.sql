-- The kits sold on current legacy orders.
SELECT *
FROM purchased_kits
WHERE order_id IN (SELECT order_id FROM orders_mart WHERE source = 'legacy')
