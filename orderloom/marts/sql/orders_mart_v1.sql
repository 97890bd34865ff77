-- The earlier-generation orders, with tests and refunded discounts.
SELECT * EXCLUDE (is_copy, redeemed_pop_up, pv_cents)
FROM orders_of_both_systems
WHERE NOT is_copy
