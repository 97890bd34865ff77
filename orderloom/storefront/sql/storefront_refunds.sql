-- The storefront refunds that were paid out, in local time, with their header.
SELECT t.id AS transaction_id, t.order_id, r.id AS refund_id,
       timezone('America/Boise', timezone('UTC', t.created_at)) AS refunded_at,
       timezone('America/Boise', timezone('UTC', t.processed_at)) AS processed_at,
       date_trunc('month', refunded_at)::DATE AS bonus_period,
       t.amount_cents AS refund_cents, r.note, r.restock
FROM storefront_transactions t
LEFT JOIN store_refunds r ON r.id = t.refund_id AND r.order_id = t.order_id
WHERE t.kind = 'refund' AND t.status = 'success' AND NOT t.test
