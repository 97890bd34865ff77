-- Every member's place in the sponsor tree, or in or below a loop.
WITH ends AS (
    SELECT *, coalesce(next_id = ancestor_id OR NOT list_contains(path, next_id), true) AS rooted
    FROM sponsor_paths
    QUALIFY distance = max(distance) OVER (PARTITION BY member_id)
)
SELECT member_id,
       CASE WHEN rooted THEN 'rooted' WHEN next_id = member_id THEN 'in_loop'
            ELSE 'below_loop' END AS placement,
       CASE WHEN rooted THEN ancestor_id END AS root_id,
       CASE WHEN rooted THEN path[-2] END AS leg_id,
       CASE WHEN rooted THEN distance END AS depth
FROM ends
