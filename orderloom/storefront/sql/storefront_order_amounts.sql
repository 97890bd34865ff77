-- Each live order's totals, rebuilt from its lines, taxes, shipping, codes and payments.
WITH entries(order_id, account, dollars) AS (
    SELECT order_id, 'goods', price * quantity - total_discount FROM store_order_lines
    UNION ALL
    SELECT order_id, 'tax', unnest(tax_lines).price FROM store_order_lines
    UNION ALL
    SELECT id, 'shipping', unnest(shipping_lines).discounted_price FROM store_orders
    UNION ALL
    SELECT id, 'shipping tax', unnest(shipment.tax_lines).price
    FROM store_orders, unnest(shipping_lines) AS listed(shipment)
    UNION ALL
    SELECT id, 'code', unnest(discount_codes).amount FROM store_orders
    UNION ALL
    SELECT order_id, 'paid ' || kind, amount FROM storefront_transactions WHERE status = 'success'
)
SELECT o.id AS order_id,
       coalesce(100 * sum(dollars) FILTER (account = 'goods'), 0)::BIGINT AS subtotal_cents,
       coalesce(100 * sum(dollars) FILTER (account = 'tax'), 0)::BIGINT AS sales_tax_cents,
       coalesce(100 * sum(dollars) FILTER (account = 'shipping'), 0)::BIGINT AS shipping_cents,
       coalesce(100 * sum(dollars) FILTER (account = 'shipping tax'), 0)::BIGINT AS shipping_tax_cents,
       coalesce(100 * sum(dollars) FILTER (account = 'code'), 0)::BIGINT AS discount_cents,
       coalesce(100 * sum(dollars) FILTER (account = 'paid sale'), 0)::BIGINT AS invoice_cents,
       coalesce(100 * sum(dollars) FILTER (account = 'paid refund'), 0)::BIGINT AS refund_cents,
       invoice_cents - refund_cents AS net_cents
FROM store_orders o
LEFT JOIN entries e ON e.order_id = o.id
WHERE NOT o.is_deleted
GROUP BY o.id
