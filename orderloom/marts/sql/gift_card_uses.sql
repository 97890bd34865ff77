-- Gift-card payments on processed storefront orders.
SELECT t.id AS transaction_id, order_id, t.amount AS credit_amount, t.created_at, o.member_id
FROM storefront_transactions t
JOIN processed_orders_mart o USING (order_id)
WHERE o.source = 'storefront' AND t.gateway = 'gift_card' AND t.kind = 'sale'
