-- Each subscriber's unbroken runs of monthly subscription orders.
WITH monthly AS (
    SELECT customer_id, bonus_period, count(*) AS orders, sum(net_cents) AS cents,
           lag(bonus_period) OVER (PARTITION BY customer_id ORDER BY bonus_period) + INTERVAL 1 MONTH
               IS DISTINCT FROM bonus_period AS restarts
    FROM processed_orders_mart
    WHERE source = 'storefront' AND customer_id IS NOT NULL
      AND list_has_any(order_tags, ['Subscription_First_Order', 'Subscription_Recurring_Order'])
    GROUP BY customer_id, bonus_period
),
started AS (
    SELECT *, max(bonus_period) FILTER (restarts) OVER (PARTITION BY customer_id ORDER BY bonus_period)
                  AS first_period
    FROM monthly
)
SELECT customer_id, first_period, max(bonus_period) AS last_period, count(*)::INTEGER AS month_count,
       sum(orders)::BIGINT AS order_count, sum(cents)::BIGINT AS net_cents,
       max(bonus_period) + INTERVAL 1 MONTH < (SELECT max(bonus_period) FROM monthly) AS lapsed
FROM started
GROUP BY customer_id, first_period
