-- The earlier-generation orders that are paid.
SELECT source, order_id, member_id, bonus_period, created_at, financial_status, fulfillment_status,
       subtotal_cents, subtotal_refund_cents, invoice_cents, refund_cents, net_cents, test
FROM orders_mart_v1
WHERE financial_status = 'paid'
