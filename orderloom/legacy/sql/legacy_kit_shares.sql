-- Heads and matched components of sales and refunds, with the part of the kit's price that each receives.
-- Hundredths are rounded half away from zero in integers: (200n + d) // 2d for a quotient n / d.
WITH summed AS (
    SELECT *, sum(coalesce(suggested_cents, 0)) FILTER (kit_line > 0)
                  OVER (PARTITION BY order_id, head_sku, promo_id) AS component_sum
    FROM legacy_kit_lines
),
matched AS (
    SELECT k.*,
           CASE WHEN k.component_sum <> 0 THEN coalesce(k.suggested_cents, 0) ELSE 0 END::HUGEINT AS part,
           coalesce(nullif(k.component_sum, 0), 1) AS whole,
           part * h.suggested_cents AS weighted,
           coalesce(contains(k.product_name, 'Perk Pack'), false) AS giveaway
    FROM summed k
    JOIN legacy_kit_lines h
      ON h.order_id = k.order_id AND h.head_sku = k.head_sku AND h.promo_id = k.promo_id AND h.kit_line = 0
     AND h.order_line IN (k.order_line::BIGINT - k.kit_line, k.order_line::BIGINT + k.kit_line)
    QUALIFY row_number() OVER (PARTITION BY k.order_line_id ORDER BY h.order_line, h.order_line_id DESC) = 1
)
SELECT order_line_id, order_id, is_refund, head_line_id,
       (SELECT original_order FROM legacy_orders_staged o WHERE o.order_id = m.order_id) AS original_order,
       quantity_returned, order_line, kit_line, sku, head_sku, skuable_type, product_name, component_status,
       promo_id, quantity_ordered,
       if(giveaway, 0, retail_cents) AS retail_cents,
       list_price_cents,
       if(giveaway, 0, suggested_cents) AS line_price_cents,
       CASE WHEN kit_line > 0 THEN component_sum END::BIGINT AS kit_sum_cents,
       (0.01 * CASE WHEN kit_line > 0
                    THEN sign(part * whole) * ((200 * abs(part) + abs(whole)) // (2 * abs(whole)))
               END::BIGINT)::DECIMAL(18, 2) AS share,
       (0.01 * CASE WHEN kit_line = 0 AND sku IN ('2836', '2744', '1835')
                    THEN 100 * coalesce(component_sum, if(skuable_type = 'Bundle', suggested_cents, NULL))
                    WHEN head_sku = '0' THEN 0
                    WHEN kit_line > 0
                    THEN sign(weighted * whole) * ((200 * abs(weighted) + abs(whole)) // (2 * abs(whole)))
               END::BIGINT)::DECIMAL(18, 2) AS allocated_cents
FROM matched m
