-- Repeated rows and dangling references in the raw tables.
SELECT 'store_transactions' AS table_name, 'id' AS column_name, 'unique' AS rule_name,
       count(*) AS checked_rows, count(*) - count(DISTINCT id) AS failed_rows
FROM store_transactions
UNION ALL
SELECT 'store_metafields', 'id', 'unique', count(*), count(*) - count(DISTINCT id)
FROM store_metafields
UNION ALL
SELECT 'legacy_members', 'member_id', 'unique', count(*), count(*) - count(DISTINCT member_id)
FROM legacy_members
UNION ALL
SELECT 'legacy_order_lines', 'order_number', 'reference', count(*),
       count(order_number) FILTER (order_number NOT IN (SELECT order_number FROM legacy_orders))
FROM legacy_order_lines
UNION ALL
SELECT 'legacy_orders', 'original_order', 'reference', count(*),
       count(original_order) FILTER (original_order NOT IN (SELECT order_number FROM legacy_orders))
FROM legacy_orders
UNION ALL
SELECT 'legacy_orders', 'member_id', 'reference', count(*),
       count(member_id) FILTER (member_id NOT IN (SELECT member_id FROM legacy_members))
FROM legacy_orders
UNION ALL
SELECT 'legacy_members', 'sponsor_id', 'reference', count(*),
       count(sponsor_id) FILTER (sponsor_id NOT IN (SELECT member_id FROM legacy_members))
FROM legacy_members
UNION ALL
SELECT 'store_order_lines', 'order_id', 'reference', count(*),
       count(order_id) FILTER (order_id NOT IN (SELECT id FROM store_orders))
FROM store_order_lines
UNION ALL
SELECT 'store_transactions', 'order_id', 'reference', count(*),
       count(order_id) FILTER (order_id NOT IN (SELECT id FROM store_orders))
FROM store_transactions
UNION ALL
SELECT 'store_refunds', 'order_id', 'reference', count(*),
       count(order_id) FILTER (order_id NOT IN (SELECT id FROM store_orders))
FROM store_refunds
UNION ALL
SELECT 'store_orders', 'customer_id', 'reference', count(*),
       count(customer_id) FILTER (customer_id NOT IN (SELECT id FROM store_customers))
FROM store_orders
UNION ALL
SELECT 'store_transactions', 'refund_id', 'reference', count(*),
       count(refund_id) FILTER (refund_id NOT IN (SELECT id FROM store_refunds))
FROM store_transactions
UNION ALL
SELECT 'store_refunds', 'line_refunds', 'reference', (SELECT count(*) FROM store_refunds), count(DISTINCT id)
FROM (SELECT id, unnest(line_refunds).order_line_id AS line_id FROM store_refunds)
WHERE line_id IS NOT NULL AND line_id NOT IN (SELECT id FROM store_order_lines)
