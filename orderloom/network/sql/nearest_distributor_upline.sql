-- The closest distributor above each member.
SELECT member_id,
       arg_min(ancestor_id, distance) FILTER (member_status = 'D' AND distance > 0) AS upline_id,
       min(distance) FILTER (member_status = 'D' AND distance > 0) AS distance
FROM sponsor_paths
GROUP BY member_id
