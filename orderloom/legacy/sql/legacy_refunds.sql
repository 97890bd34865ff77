-- The legacy refunds that were paid out, under the sale that they refund.
SELECT order_id AS refund_order_id, original_order AS order_id, entered_at AS refunded_at,
       posted_at AS processed_at, bonus_period, coalesce(invoice_cents, 0) AS refund_cents
FROM legacy_orders_staged
WHERE order_source = 904
  AND order_status NOT IN (1, 9)
  AND original_order IN (SELECT order_id FROM legacy_orders_staged WHERE order_source <> 904)
