-- The distinct party rewards of both systems.
SELECT source, order_id, d.discount_cents AS credit_cents, d.created_at, o.member_id, d.member_status
FROM order_discounts_mart d
JOIN orders_mart o USING (source, order_id)
WHERE contains(d.discount_code, 'POP') OR contains(d.discount_code, 'TS')
UNION
SELECT 'legacy', * EXCLUDE (order_line_id)
FROM legacy_reward_credits
