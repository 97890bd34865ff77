-- Sales tax collected and paid back per state, each refund in the month in which it was made.
WITH events(state, taxed_at, is_refund, cents) AS (
    SELECT ship_to_state, created_at, false, coalesce(sales_tax_cents, 0) + coalesce(shipping_tax_cents, 0)
    FROM processed_orders_mart
    UNION ALL
    SELECT o.ship_to_state, r.refunded_at, true, coalesce(s.sales_tax_cents, 0)
    FROM legacy_refunds r
    JOIN legacy_orders_staged s ON s.order_id = r.refund_order_id
    JOIN processed_orders_mart o ON o.source = 'legacy' AND o.order_id = r.order_id
    UNION ALL
    SELECT o.ship_to_state, timezone('America/Boise', timezone('UTC', r.created_at)), true,
           100 * (coalesce(list_sum([x.total_tax FOR x IN r.line_refunds]), 0)
                  - coalesce(list_sum([x.tax_amount FOR x IN r.adjustments]), 0))
    FROM store_refunds r
    JOIN processed_orders_mart o ON o.source = 'storefront' AND o.order_id = r.order_id
),
totals AS (
    SELECT coalesce(state, 'unknown') AS state, coalesce(strftime(taxed_at, '%Y-%m'), 'unknown') AS tax_month,
           count(*) FILTER (NOT is_refund) AS order_count, count(*) FILTER (is_refund) AS refund_count,
           sum(if(is_refund, 0, cents))::BIGINT AS collected_cents, sum(if(is_refund, cents, 0))::BIGINT AS refunded_cents
    FROM events
    GROUP BY 1, 2
)
SELECT *, collected_cents - refunded_cents AS net_cents
FROM totals
