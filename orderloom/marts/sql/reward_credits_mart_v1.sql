-- Gift-card payments in dollars and legacy credits in cents.
SELECT 'storefront' AS source, order_id, credit_amount::DECIMAL(18, 2) AS credit_amount, created_at,
       member_id, NULL::VARCHAR AS member_status
FROM gift_card_uses
UNION ALL
SELECT 'legacy', order_id, credit_cents::DECIMAL(18, 2), created_at, member_id, member_status
FROM legacy_reward_credits
