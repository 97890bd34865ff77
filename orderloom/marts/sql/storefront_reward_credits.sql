-- The pop-up reward codes redeemed on processed storefront orders.
SELECT order_id, d.discount_cents AS credit_cents, o.created_at, o.member_id, o.member_status
FROM order_discounts_mart d
JOIN processed_orders_mart o USING (source, order_id)
WHERE source = 'storefront' AND contains(d.discount_code, 'POP')
