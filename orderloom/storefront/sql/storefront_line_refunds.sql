-- Refunded storefront lines in cents, with their order and product.
WITH refunded AS (
    SELECT id AS refund_id, item.*
    FROM (SELECT id, unnest(line_refunds) AS item FROM store_refunds)
    WHERE item IS NOT NULL
)
SELECT refund_id, order_line_id, order_id, sku, product_id, product_name, restock_type,
       (100 * subtotal)::BIGINT AS refund_price_cents, quantity AS refund_quantity,
       (100 * total_tax)::BIGINT AS refund_tax_cents, refund_price_cents * quantity AS pre_tax_refund_cents,
       bundle_line_id
FROM refunded
LEFT JOIN storefront_lines_conformed USING (order_line_id)
