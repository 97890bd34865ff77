-- Qualifying volume rolled up the sponsor tree for every bonus period.
SELECT ancestor_id AS member_id, bonus_period,
       sum(if(distance = 0, pv_cents, 0))::BIGINT AS own_pv_cents,
       sum(if(distance = 1, pv_cents, 0))::BIGINT AS first_level_pv_cents,
       sum(if(distance > 0, pv_cents, 0))::BIGINT AS downline_pv_cents,
       count(*) FILTER (distance > 0) AS active_downline
FROM member_period_volume
JOIN sponsor_paths USING (member_id)
JOIN sponsor_tree_levels USING (member_id)
WHERE placement = 'rooted'
GROUP BY ancestor_id, bonus_period
