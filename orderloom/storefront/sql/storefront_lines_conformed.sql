-- Storefront lines priced after bundle, loyalty-box and order discounts.
WITH discounted AS (
    SELECT c.order_line_id, c.line_price_cents, coalesce(sum(d.bundle_discount_cents), 0)::BIGINT AS discount
    FROM storefront_line_classes c
    LEFT JOIN storefront_bundle_discounts d ON d.order_line_id = c.order_line_id
    GROUP BY ALL
),
priced AS (
    SELECT order_line_id, bundle_line_id, bundle_discount_cents, subtotal_cents, pre_tax_cents
    FROM loyalty_box_allocation
    UNION ALL
    SELECT order_line_id, NULL, discount, line_price_cents - discount, 100 * pre_tax_price
    FROM discounted
    JOIN store_order_lines ON id = order_line_id
    ANTI JOIN loyalty_box_allocation USING (order_line_id)
)
SELECT c.order_line_id, c.order_id, c.product_id, c.catalog_id, c.variant_id, l.title AS product_name,
       l.variant_title AS variant_name, c.sku, l.line_index AS order_line, c.bundle_type, c.product_tag,
       p.bundle_line_id, c.price_cents, l.quantity AS quantity_ordered, c.line_price_cents,
       p.bundle_discount_cents::DECIMAL(18, 2) AS bundle_discount_cents,
       p.subtotal_cents::DECIMAL(18, 2) AS subtotal_cents,
       round(p.subtotal_cents - p.pre_tax_cents)::DECIMAL(18, 2) AS order_discount_cents,
       p.pre_tax_cents::DECIMAL(18, 2) AS pre_tax_cents,
       l.fulfillable_quantity, l.gift_card
FROM storefront_line_classes c
JOIN priced p ON p.order_line_id = c.order_line_id
JOIN store_order_lines l ON l.id = c.order_line_id
