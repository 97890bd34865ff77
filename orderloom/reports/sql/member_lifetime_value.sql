-- Each member's whole buying history and rank by value.
WITH histories AS (
    SELECT member_id, count(*) FILTER (source = 'legacy') AS legacy_orders,
           count(*) FILTER (source = 'storefront') AS storefront_orders, min(created_at) AS first_order_at,
           max(created_at) AS last_order_at, coalesce(sum(refund_cents), 0)::BIGINT AS refund_cents,
           coalesce(sum(net_cents), 0)::BIGINT AS net_cents
    FROM processed_orders_mart
    WHERE member_id IS NOT NULL
    GROUP BY member_id
)
SELECT *, rank() OVER (ORDER BY net_cents DESC) AS value_rank,
       ((10 * value_rank - 1) // count(*) OVER () + 1)::INTEGER AS value_decile
FROM histories
