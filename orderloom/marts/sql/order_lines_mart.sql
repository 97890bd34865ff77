-- The lines of the current orders, with the buyer's status.
SELECT l.*, o.member_status
FROM order_lines_mart_v1 l
JOIN orders_mart o ON o.source = l.source AND o.order_id = l.order_id
