-- Units and revenue per bonus period and sku, after allocation and refunds.
WITH movements AS (
    SELECT source, order_id, sku, quantity_ordered, pre_tax_cents FROM order_lines_mart
    UNION ALL BY NAME
    SELECT source, order_id, sku, refund_quantity, pre_tax_refund_cents FROM order_line_refunds_mart
)
SELECT bonus_period, sku, coalesce(sum(quantity_ordered), 0)::BIGINT AS units_sold,
       coalesce(sum(refund_quantity), 0)::BIGINT AS units_refunded,
       coalesce(sum(pre_tax_cents), 0)::DECIMAL(28, 2) AS sales_cents,
       coalesce(sum(pre_tax_refund_cents), 0)::DECIMAL(28, 2) AS refunded_cents,
       (sales_cents - refunded_cents)::DECIMAL(28, 2) AS net_cents
FROM movements
JOIN processed_orders_mart USING (source, order_id)
WHERE sku IS NOT NULL AND bonus_period IS NOT NULL
GROUP BY bonus_period, sku
