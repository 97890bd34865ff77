-- Days from order to refund, per system and bonus period.
WITH lags AS (
    SELECT source, o.bonus_period, r.refund_cents, r.refunded_at::DATE - o.created_at::DATE AS days
    FROM refunds_mart r
    JOIN orders_mart o USING (source, order_id)
)
SELECT source, bonus_period, count(*) AS refund_count, count(*) FILTER (days <= 30) AS within_30_days,
       coalesce(sum(refund_cents), 0)::BIGINT AS refund_cents,
       list(days ORDER BY days)[ceil(count(*) * 0.5)::BIGINT]::INTEGER AS median_days,
       list(days ORDER BY days)[ceil(count(*) * 0.9)::BIGINT]::INTEGER AS p90_days
FROM lags
WHERE days IS NOT NULL AND bonus_period IS NOT NULL
GROUP BY source, bonus_period
