-- The row count and control total of each current mart.
WITH totals(table_name, schema_name, row_count, cents) AS (
    SELECT 'orders', 'orders', count(*), sum(net_cents)::DECIMAL(28, 2) FROM orders_mart
    UNION ALL SELECT 'order_lines', 'orders', count(*), sum(pre_tax_cents) FROM order_lines_mart
    UNION ALL SELECT 'processed_orders', 'orders', count(*), sum(net_cents) FROM processed_orders_mart
    UNION ALL SELECT 'order_discounts', 'orders', count(*), sum(discount_cents) FROM order_discounts_mart
    UNION ALL SELECT 'discount_info', 'orders', count(*), sum(value_cents) FROM discount_info_mart
    UNION ALL SELECT 'order_line_refunds', 'orders', count(*), sum(pre_tax_refund_cents)
              FROM order_line_refunds_mart
    UNION ALL SELECT 'refunds', 'transaction_metrics', count(*), sum(refund_cents) FROM refunds_mart
    UNION ALL SELECT 'reward_credits', 'transaction_metrics', count(*), sum(credit_cents)
              FROM reward_credits_mart
    UNION ALL SELECT 'bundle_purchases', 'bundles', count(*), sum(pre_tax_cents) FROM bundle_purchases_mart
    UNION ALL SELECT 'bundle_variants', 'bundles', count(*), 0 FROM bundle_variants_mart
    UNION ALL SELECT 'product_variants', 'products', count(*), 0 FROM product_variants_mart
    UNION ALL SELECT 'members', 'members', count(*), 0 FROM members_mart
)
SELECT table_name, schema_name, row_count, coalesce(cents, 0)::DECIMAL(28, 2) AS control_cents
FROM totals
