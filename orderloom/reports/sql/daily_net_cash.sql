-- A gap-free daily series of money invoiced and refunded.
WITH movements(calendar_date, invoiced, refunded) AS (
    SELECT created_at::DATE, invoice_cents, 0 FROM processed_orders_mart
    UNION ALL
    SELECT refunded_at::DATE, 0, refund_cents FROM refunds_mart
),
calendar(calendar_date) AS (
    SELECT unnest(generate_series(min(calendar_date), max(calendar_date), INTERVAL 1 DAY))::DATE
    FROM movements
),
daily AS (
    SELECT calendar_date, coalesce(sum(invoiced), 0)::BIGINT AS invoice_cents,
           coalesce(sum(refunded), 0)::BIGINT AS refund_cents, invoice_cents - refund_cents AS net_cents
    FROM calendar
    LEFT JOIN movements USING (calendar_date)
    GROUP BY calendar_date
)
SELECT *, sum(net_cents) OVER (ORDER BY calendar_date ROWS 27 PRECEDING)::BIGINT AS net_28d_cents,
       sum(net_cents) OVER (ORDER BY calendar_date)::BIGINT AS running_net_cents
FROM daily
