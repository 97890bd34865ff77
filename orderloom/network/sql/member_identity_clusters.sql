-- Accounts joined by chains of shared member ids, e-mail addresses and phone numbers.
WITH RECURSIVE accounts AS (
    SELECT *, row_number() OVER (ORDER BY source, account_id) AS place
    FROM (
        SELECT 'storefront' AS source, customer_id AS account_id, member_id, email,
               regexp_replace(phone, '[^0-9]', '', 'g') AS digits
        FROM members_mart
        UNION ALL
        SELECT 'legacy', member_id, member_id, email_address, NULL FROM legacy_members_staged
    )
),
tokens(place, token) AS (
    SELECT place, 'member ' || member_id FROM accounts
    UNION ALL
    SELECT place, 'phone ' || digits FROM accounts WHERE len(digits) >= 7
    UNION ALL
    SELECT place,
           'mail ' || translate(trim(email, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    FROM accounts
    WHERE trim(email, ' ') <> ''
),
reachable(place, other) AS (
    SELECT place, place FROM accounts
    UNION
    SELECT reachable.place, theirs.place
    FROM reachable
    JOIN tokens ours ON ours.place = reachable.other
    JOIN tokens theirs ON theirs.token = ours.token
),
clusters AS (
    SELECT place, min(other) AS first_place, count(*) AS cluster_size FROM reachable GROUP BY place
)
SELECT a.source, a.account_id, f.source AS cluster_source, f.account_id AS cluster_id, c.cluster_size
FROM clusters c
JOIN accounts a ON a.place = c.place
JOIN accounts f ON f.place = c.first_place
