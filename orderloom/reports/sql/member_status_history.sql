-- The spells in which a member's orders all record the same status.
WITH flagged AS (
    SELECT member_id, member_status, created_at, row_number() OVER history AS place,
           member_status IS DISTINCT FROM lag(member_status) OVER history AS changed
    FROM orders_mart
    WHERE member_id IS NOT NULL AND member_status IS NOT NULL AND created_at IS NOT NULL
    WINDOW history AS (PARTITION BY member_id ORDER BY created_at, source, order_id)
),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY member_id ORDER BY place) AS spell_number
    FROM flagged
)
SELECT member_id, spell_number, member_status, min(created_at) AS valid_from,
       lead(min(created_at)) OVER (PARTITION BY member_id ORDER BY spell_number) AS valid_to,
       count(*) AS order_count
FROM numbered
GROUP BY member_id, spell_number, member_status
