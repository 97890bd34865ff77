-- The loyalty boxes sold on current storefront orders.
SELECT *
FROM purchased_boxes
WHERE order_id IN (SELECT order_id FROM orders_mart WHERE source = 'storefront')
