-- Live legacy lines with their catalog product and, from 2020 on, details of their order.
SELECT l.id AS order_line_id, l.order_number AS order_id, l.order_line, l.kit_line, l.item_code AS sku,
       c.sku_id, c.skuable_id AS catalog_id, coalesce(c.entry.name, l.item_name_1) AS product_name,
       l.flag_2 AS component_status, l.promo_id, l.sales_category, l.quantity_ordered, l.quantity_returned,
       l.quantity_shipped,
       (100 * l.price_1)::BIGINT AS retail_cents,
       (100 * l.price_2)::BIGINT AS pv_cents,
       (100 * l.price_3)::BIGINT AS taxable_cents,
       (100 * l.price_4)::BIGINT AS commissionable_cents,
       (100 * l.sales_price)::BIGINT AS sales_price_cents,
       (100 * l.taxable_price)::BIGINT AS taxable_price_cents,
       o.currency_code, o.member_status, l.last_update_time AS updated_at
FROM legacy_order_lines l
LEFT JOIN catalog_skus c
       ON c.sku = l.item_code AND c.skuable_type IN ('Product', 'Bundle') AND c.entry IS NOT NULL
LEFT JOIN legacy_orders_staged o ON o.order_id = l.order_number AND o.bonus_period >= DATE '2020-01-01'
WHERE NOT l.is_deleted
