-- Storefront lines with the boxes that their discount titles name.
WITH offers AS (
    SELECT id AS order_id, application.application_index,
           ltrim(regexp_extract_all(application.title, '[^-]+')[2], ' ') AS box_sku
    FROM store_orders, unnest(discount_applications) AS listed(application)
),
allocated AS (
    SELECT id AS order_line_id, order_id, unnest(discount_allocations, recursive := true)
    FROM store_order_lines
),
taken AS (
    SELECT DISTINCT order_line_id, order_id, box_sku
    FROM allocated
    JOIN offers USING (order_id, application_index)
)
SELECT t.order_line_id, t.order_id,
       list({box_line_id: b.id,
             sku: b.sku,
             title: b.title,
             quantity: b.quantity,
             price_dollars: round(b.price)::BIGINT,
             subtotal_dollars: round(b.price * b.quantity)::BIGINT,
             total_dollars: round(b.pre_tax_price)::BIGINT} ORDER BY b.id) AS boxes
FROM taken t
JOIN store_order_lines b ON b.order_id = t.order_id AND b.sku = t.box_sku
GROUP BY ALL
