-- One row per legacy kit with components, whatever its order.
SELECT l.order_id, l.bundle_line_id, kit.kit_sku AS bundle_sku, kit.kit_name AS bundle_name, kit.price_cents,
       kit.quantity AS quantity_ordered, kit.total_cents AS pre_tax_cents,
       list(l.sku ORDER BY l.sku) AS product_skus
FROM legacy_lines_conformed l
JOIN (SELECT order_line_id, bundle_properties[1] AS kit FROM legacy_kit_properties) USING (order_line_id)
GROUP BY ALL
