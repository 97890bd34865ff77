-- The amount of each bundle discount on each storefront line.
WITH bundled AS (
    SELECT DISTINCT id AS order_id, application.application_index
    FROM store_orders, unnest(discount_applications) AS listed(application)
    WHERE application.target_selection = 'explicit' AND application.target_type = 'line_item'
      AND application.allocation_method = 'across'
),
allocated AS (
    SELECT id AS order_line_id, order_id, unnest(discount_allocations, recursive := true)
    FROM store_order_lines
)
SELECT order_line_id, application_index, order_id, (100 * sum(amount))::BIGINT AS bundle_discount_cents
FROM allocated
JOIN bundled USING (order_id, application_index)
GROUP BY ALL
