-- Legacy lines that are neither kit heads nor bookkeeping entries, with the revenue that each carries.
SELECT l.*, o.order_source, o.original_order, p.bundle_properties[1].bundle_line_id AS bundle_line_id,
       if(p.order_line_id IS NULL, l.retail_cents, p.list_price_cents) AS price_cents,
       price_cents * l.quantity_ordered AS line_price_cents,
       if(l.kit_line > 0, p.allocated_cents, line_price_cents)::DECIMAL(18, 2) AS revenue_cents
FROM legacy_lines_staged l
JOIN legacy_orders_staged o ON o.order_id = l.order_id
LEFT JOIN legacy_kit_properties p ON p.order_line_id = l.order_line_id
WHERE l.sku NOT IN ('Discount', 'HOSTCREDIT') AND l.component_status NOT IN ('M', 'P')
