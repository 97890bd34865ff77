-- Each live order's refunds, split into goods, tax, shipping and other adjustments.
WITH entries(order_id, account, net, tax) AS (
    SELECT l.order_id, 'goods', 100 * item.subtotal, 100 * item.total_tax
    FROM (SELECT unnest(line_refunds) AS item FROM store_refunds)
    JOIN store_order_lines l ON l.id = item.order_line_id
    UNION ALL
    SELECT order_id, if(item.kind = 'shipping_refund', 'shipping', 'other'), 100 * item.amount,
           100 * item.tax_amount
    FROM store_refunds, unnest(adjustments) AS listed(item)
    WHERE item.kind IS NOT NULL
)
SELECT o.id AS order_id,
       coalesce(abs(sum(net) FILTER (account = 'goods')), 0)::BIGINT AS subtotal_refund_cents,
       coalesce(abs(sum(tax) FILTER (account = 'goods')), 0)::BIGINT AS sales_tax_refund_cents,
       coalesce(abs(sum(net) FILTER (account = 'shipping')), 0)::BIGINT AS shipping_refund_cents,
       coalesce(abs(sum(tax) FILTER (account = 'shipping')), 0)::BIGINT AS shipping_tax_refund_cents,
       coalesce(sum(net) FILTER (account = 'other'), 0)::BIGINT AS adjustment_cents,
       coalesce(sum(tax) FILTER (account = 'other'), 0)::BIGINT AS adjustment_tax_cents
FROM store_orders o
LEFT JOIN entries e ON e.order_id = o.id
WHERE NOT o.is_deleted
GROUP BY o.id
