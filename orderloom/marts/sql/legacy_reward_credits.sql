-- The reward credits redeemed on processed legacy orders.
SELECT l.id AS order_line_id, o.order_id, (-100 * l.price_1)::BIGINT AS credit_cents, o.created_at,
       o.member_id, o.member_status
FROM legacy_order_lines l
JOIN processed_orders_mart o ON o.order_id = l.order_number AND o.source = 'legacy'
WHERE NOT l.is_deleted AND l.item_code = 'HOSTCREDIT'
