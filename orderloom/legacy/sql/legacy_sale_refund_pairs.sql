-- Each legacy sale beside each of its refund orders.
SELECT s.order_id, s.member_id, s.order_source, s.order_status, s.bonus_period, s.entered_at, s.invoice_cents,
       r.order_id AS refund_order_id, r.entered_at AS refunded_at, r.posted_at AS processed_at,
       r.bonus_period AS refund_bonus_period, r.order_status AS refund_order_status,
       coalesce(r.retail_cents, 0) AS subtotal_refund_cents,
       coalesce(r.discount_cents, 0) AS discount_refund_cents,
       coalesce(r.sales_tax_cents, 0) AS sales_tax_refund_cents,
       coalesce(r.shipping_cents, 0) AS shipping_refund_cents,
       coalesce(r.invoice_cents, 0) AS refund_cents
FROM legacy_orders_staged s
LEFT JOIN legacy_orders_staged r ON r.original_order = s.order_id AND r.order_source = 904
WHERE s.order_source <> 904
