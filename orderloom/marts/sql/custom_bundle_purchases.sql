-- The bundles that buyers put together on current storefront orders.
SELECT *
FROM purchased_custom_bundles
WHERE order_id IN (SELECT order_id FROM orders_mart WHERE source = 'storefront')
