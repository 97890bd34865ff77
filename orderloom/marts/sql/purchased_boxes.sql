-- One row per loyalty box with contents, whatever its order.
WITH filled AS (
    SELECT order_id, boxes[1] AS box, coalesce(list(sku ORDER BY sku) FILTER (sku IS NOT NULL), []) AS skus
    FROM storefront_lines_conformed
    JOIN loyalty_box_properties USING (order_line_id, order_id)
    WHERE bundle_line_id IS NOT NULL
    GROUP BY order_id, boxes
)
SELECT DISTINCT order_id, box.box_line_id AS bundle_line_id, box.sku AS bundle_sku, box.title AS bundle_name,
       100 * box.price_dollars AS price_cents, box.quantity AS quantity_ordered,
       100 * box.total_dollars AS pre_tax_cents, skus AS product_skus
FROM filled
