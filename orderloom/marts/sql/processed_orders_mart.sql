-- The orders that have shipped or have no fulfilment status yet.
SELECT *
FROM orders_mart
WHERE coalesce(fulfillment_status, '') NOT IN ('cancelled', 'unfulfilled')
