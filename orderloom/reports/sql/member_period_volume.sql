-- Each member's own orders and qualifying volume per bonus period.
SELECT o.member_id, o.bonus_period, count(*) AS order_count,
       sum(if(o.source = 'legacy', coalesce(s.pv_cents, 0) - c.pv_refund_cents, o.pv_cents))::BIGINT
           AS pv_cents,
       coalesce(sum(o.net_cents), 0)::BIGINT AS net_cents
FROM processed_orders_mart o
LEFT JOIN legacy_orders_staged s ON s.order_id = o.order_id
LEFT JOIN legacy_orders_conformed c ON c.order_id = o.order_id
WHERE o.member_id IS NOT NULL AND o.bonus_period IS NOT NULL
GROUP BY ALL
