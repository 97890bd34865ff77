-- Discount codes with the terms of their price rule.
SELECT item.id AS discount_code_id, r.id AS price_rule_id, item.code AS discount_code,
       title AS price_rule_title, created_at, starts_at, ends_at, target_type, target_selection,
       allocation_method, prerequisite_subtotal_range, prerequisite_quantity_range,
       prerequisite_shipping_price_range, value_type, (100 * rule_value)::BIGINT AS value_cents
FROM store_price_rules r, unnest(r.discount_codes) AS listed(item)
WHERE item IS NOT NULL
