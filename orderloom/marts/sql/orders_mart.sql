-- The orders of both systems, without copies and tests.
SELECT * EXCLUDE (is_copy, discount_refund_cents)
         REPLACE (coalesce(shipping_tax_cents, 0) AS shipping_tax_cents)
FROM orders_of_both_systems
WHERE NOT is_copy AND test IS NOT TRUE
