-- The five best-selling products of each category and bonus period.
WITH sales AS (
    SELECT bonus_period, coalesce(category_name, 'unknown') AS category_name, sku, title, net_cents
    FROM product_net_sales
    JOIN catalog_products USING (sku)
    WHERE skuable_type = 'Product'
)
SELECT bonus_period, category_name,
       row_number() OVER (category ORDER BY net_cents DESC, sku)::INTEGER AS sales_rank,
       sku, title, net_cents,
       net_cents::DOUBLE / nullif(sum(net_cents) OVER category, 0)::DOUBLE AS category_share
FROM sales
WINDOW category AS (PARTITION BY bonus_period, category_name)
QUALIFY sales_rank <= 5
