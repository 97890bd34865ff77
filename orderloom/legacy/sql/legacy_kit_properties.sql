-- Each component that stands properly under a head, with that kit as a nested value.
SELECT c.order_line_id, c.order_id, c.is_refund, c.list_price_cents, c.allocated_cents,
       [{kit_sku: h.head_sku,
         kit_name: h.product_name,
         price_cents: h.retail_cents,
         quantity: if(h.is_refund, h.quantity_returned, h.quantity_ordered),
         total_cents: h.line_price_cents,
         bundle_line_id: h.order_line_id,
         sale_order_id: if(h.is_refund, h.original_order, h.order_id),
         component_line_id: c.order_line_id}] AS bundle_properties
FROM legacy_kit_shares c
JOIN legacy_kit_shares h
  ON h.order_id = c.order_id AND h.head_sku = c.head_sku AND h.promo_id = c.promo_id
 AND h.kit_line = 0 AND h.order_line = c.order_line::BIGINT - c.kit_line
WHERE c.kit_line > 0 AND c.component_status NOT IN ('M', 'P') AND (h.is_refund OR h.component_status IN ('M', 'P'))
QUALIFY row_number() OVER (PARTITION BY c.order_line_id ORDER BY h.order_line_id DESC) = 1
