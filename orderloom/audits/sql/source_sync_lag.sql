-- How late rows arrive, per table and month of change.
WITH arrivals(table_name, id, changed_at, synced_at) AS (
    SELECT 'store_orders', id, updated_at, synced_at FROM store_orders
    UNION SELECT 'store_customers', id, updated_at, synced_at FROM store_customers
    UNION SELECT 'store_metafields', id, updated_at, synced_at FROM store_metafields
    UNION SELECT 'store_transactions', id, created_at, synced_at FROM store_transactions
    UNION SELECT 'store_refunds', id, created_at, synced_at FROM store_refunds
),
lagged AS (
    SELECT *, floor((epoch_us(synced_at) - epoch_us(changed_at)) / 1000000)::BIGINT AS seconds
    FROM arrivals
)
SELECT table_name, date_trunc('month', changed_at)::DATE AS change_month, count(*) AS row_count,
       count(*) FILTER (seconds > 86400) AS late_rows,
       count(*) FILTER (synced_at::DATE > last_day(changed_at)) AS next_month_rows,
       max(seconds) AS max_lag_seconds, max(synced_at) AS last_synced_at
FROM lagged
GROUP BY ALL
