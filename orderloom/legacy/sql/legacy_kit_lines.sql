-- Kit heads and components, each component with the nearest catalogued head above it.
WITH kept AS (
    SELECT l.*, o.order_source = 904 AS is_refund, c.skuable_type,
           c.skuable_type IN ('Product', 'Bundle') AS catalogued,
           CASE WHEN catalogued THEN coalesce(100 * c.entry.price, 0)::BIGINT END AS list_price_cents
    FROM legacy_lines_staged l
    JOIN legacy_orders_staged o ON o.order_id = l.order_id AND o.order_source IS NOT NULL
    LEFT JOIN catalog_skus c ON c.sku = l.sku
    WHERE c.skuable_type = 'Bundle'
       OR (o.bonus_period >= DATE '2020-01-01'
           AND (l.kit_line > 0 OR (l.kit_line = 0 AND l.component_status IN ('M', 'P'))))
)
SELECT k.order_line_id, k.order_id, k.is_refund, k.order_line, k.kit_line, k.sku, k.skuable_type,
       k.product_name, k.component_status, coalesce(k.promo_id, '0') AS promo_id, k.quantity_ordered,
       k.quantity_returned, k.retail_cents, k.list_price_cents,
       k.quantity_ordered * CASE WHEN k.kit_line > 0 THEN k.list_price_cents
                                 WHEN k.kit_line = 0 THEN k.retail_cents END AS suggested_cents,
       CASE WHEN k.kit_line = 0 AND k.catalogued THEN k.sku ELSE h.sku END AS head_sku,
       CASE WHEN k.kit_line = 0 THEN k.order_line_id ELSE h.order_line_id END AS head_line_id
FROM kept k
LEFT JOIN kept h
       ON h.order_id = k.order_id AND h.order_line < k.order_line
      AND h.kit_line = 0 AND h.catalogued AND k.kit_line > 0
QUALIFY row_number() OVER (PARTITION BY k.order_line_id ORDER BY h.order_line DESC, h.order_line_id DESC) = 1
