-- Every member with themselves and each member above them, until a chain ends or repeats.
WITH RECURSIVE walk(member_id, ancestor_id, path) AS (
    SELECT member_id, member_id, [member_id] FROM legacy_members_staged
    UNION ALL
    SELECT walk.member_id, sponsor.member_id, list_append(walk.path, sponsor.member_id)
    FROM walk
    JOIN legacy_members_staged here ON here.member_id = walk.ancestor_id
    JOIN legacy_members_staged sponsor ON sponsor.member_id = here.sponsor_id
    WHERE NOT list_contains(walk.path, sponsor.member_id)
)
SELECT walk.*, (len(path) - 1)::INTEGER AS distance, a.sponsor_id AS next_id, a.member_status
FROM walk
JOIN legacy_members_staged a ON a.member_id = walk.ancestor_id
