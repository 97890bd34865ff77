-- The earlier-generation member table.
SELECT * EXCLUDE (phone)
FROM members_mart
