-- The row count and control total of each earlier-generation mart.
WITH changed(table_name, row_count, cents) AS (
    SELECT 'orders', count(*), sum(net_cents)::DECIMAL(28, 2) FROM orders_mart_v1
    UNION ALL SELECT 'order_lines', count(*), sum(pre_tax_cents) FROM order_lines_mart_v1
    UNION ALL SELECT 'processed_orders', count(*), sum(net_cents) FROM processed_orders_mart_v1
    UNION ALL SELECT 'order_discounts', count(*), sum(discount_cents) FROM order_discounts_mart_v1
    UNION ALL SELECT 'reward_credits', count(*), sum(credit_amount) FROM reward_credits_mart_v1
    UNION ALL SELECT 'bundle_purchases', count(*), sum(pre_tax_cents) FROM bundle_purchases_mart_v1
)
SELECT table_name, row_count, coalesce(cents, 0)::DECIMAL(28, 2) AS control_cents
FROM changed
UNION ALL
SELECT table_name, row_count, control_cents
FROM warehouse_build
ANTI JOIN changed USING (table_name)
