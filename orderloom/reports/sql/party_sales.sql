-- Sales, guests and host of each selling party.
WITH attended AS (
    SELECT *, count(*) OVER (PARTITION BY party_id, host_id) AS votes
    FROM processed_orders_mart
    WHERE source = 'storefront' AND party_id NOT IN ('NONE', '')
)
SELECT party_id, first(host_id ORDER BY votes DESC, host_id) FILTER (host_id NOT IN ('NONE', '')) AS host_id,
       count(*) AS order_count, count(DISTINCT customer_id) AS guest_count,
       count(*) FILTER (redeemed_pop_up) AS reward_orders, sum(net_cents)::BIGINT AS net_cents,
       sum(pv_cents)::BIGINT AS pv_cents, min(created_at) AS first_order_at, max(created_at) AS last_order_at
FROM attended
GROUP BY party_id
