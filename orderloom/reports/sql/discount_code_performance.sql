-- Use, cost and revenue of each price rule.
WITH uses AS (
    SELECT DISTINCT id AS order_id, customer_id, created_at AS used_at, item,
           translate(item.code, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code
    FROM store_orders, unnest(discount_codes) AS listed(item)
    WHERE NOT is_deleted AND test IS NOT TRUE AND item.amount > 0
),
assigned AS (
    SELECT *
    FROM uses
    JOIN discount_info_mart
      ON translate(discount_code, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') = code
    QUALIFY row_number() OVER (
        PARTITION BY order_id, item
        ORDER BY CASE WHEN starts_at <= used_at THEN starts_at END DESC NULLS LAST, starts_at, price_rule_id
    ) = 1
),
per_order AS (
    SELECT price_rule_id, order_id, customer_id, net_cents, count(*) AS uses, sum(item.amount) AS dollars,
           count(*) FILTER (used_at < starts_at OR used_at > ends_at) AS outside
    FROM assigned
    JOIN storefront_order_amounts USING (order_id)
    GROUP BY ALL
)
SELECT r.id AS price_rule_id, coalesce(sum(uses), 0)::BIGINT AS use_count,
       coalesce(100 * sum(dollars), 0)::BIGINT AS discount_cents,
       coalesce(sum(outside), 0)::BIGINT AS outside_dates, count(order_id) AS order_count,
       count(DISTINCT customer_id) AS customer_count, coalesce(sum(net_cents), 0)::BIGINT AS net_cents
FROM store_price_rules r
LEFT JOIN per_order o ON o.price_rule_id = r.id
GROUP BY r.id
