-- The price of each loyalty box, spread over its contents.
-- Hundredths are rounded half away from zero in integers: (200n + d) // 2d for a quotient n / d.
WITH contents AS (
    SELECT c.order_line_id, c.order_id, c.line_price_cents, b.boxes,
           sum(c.line_price_cents) OVER (PARTITION BY c.order_id, b.boxes) AS group_sum
    FROM storefront_line_classes c
    JOIN loyalty_box_properties b ON b.order_line_id = c.order_line_id
    JOIN store_order_lines l ON l.id = c.order_line_id
    WHERE coalesce(len(l.properties), 0) = 0
),
fractions AS (
    SELECT *,
           if(group_sum = 0, 0, line_price_cents * sign(group_sum))::HUGEINT AS part,
           greatest(abs(group_sum), 1) AS whole,
           part * 100 * (boxes[1].subtotal_dollars + coalesce(boxes[2].subtotal_dollars, 0)) AS subtotal,
           part * 100 * (boxes[1].total_dollars + coalesce(boxes[2].total_dollars, 0)) AS pre_tax
    FROM contents
),
rounded AS (
    SELECT *, list_transform(
               [subtotal, pre_tax, line_price_cents * whole - subtotal],
               lambda n: (0.01 * (sign(n) * ((200 * abs(n) + whole) // (2 * whole)))::BIGINT)::DECIMAL(18, 2)
           ) AS amounts
    FROM fractions
)
SELECT order_line_id, order_id, boxes[1].box_line_id AS bundle_line_id, line_price_cents,
       part / whole AS share, amounts[1] AS subtotal_cents, amounts[2] AS pre_tax_cents,
       amounts[3] AS bundle_discount_cents
FROM rounded
