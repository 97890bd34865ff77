-- Party, sponsor and referral attributes and cross-system references from each live order's text.
-- Every place where "name" occurs is tried as the start of an attribute, in order.
WITH starts AS (
    SELECT id, note_attributes, unnest(range(1, len(pieces))) AS place, pieces
    FROM (SELECT *, regexp_split_to_array(note_attributes, '(?i)"name"') AS pieces FROM store_orders)
),
attributes AS (
    SELECT id, place, regexp_extract(
               array_to_string(pieces[place + 1:], '"name"'),
               replace('(?i)^ : "([a-z]+)" , "order_id" : null , "value" : "([^"]*)"', ' ', '[[:space:]]*'),
               ['name', 'value']
           ) AS attribute
    FROM starts
),
found AS (
    SELECT id, map_from_entries(list((name, value))) AS found
    FROM (SELECT id, lower(attribute.name) AS name, arg_min(attribute.value, place) AS value
          FROM attributes GROUP BY ALL)
    GROUP BY id
)
SELECT id AS order_id,
       coalesce(found['sponsorid'], 'NONE') AS sponsor_id,
       coalesce(found['partyid'], 'NONE') AS party_id,
       coalesce(found['hostid'], 'NONE') AS host_id,
       coalesce(found['dateofbirth'], 'NONE') AS date_of_birth,
       coalesce(found['referrer'], 'NONE') AS referrer,
       coalesce(found['pws'], 'NONE') AS pws,
       coalesce(found['partywebalias'], 'NONE') AS party_web_alias,
       regexp_extract(note, '^(?:[^\n]*\n){1}[^:\n]*:([^:\n]*)', 1) AS relay_reference,
       regexp_extract(note, '^(?:[^\n]*\n){2}[^:\n]*:([^:\n]*)', 1) AS legacy_reference
FROM store_orders
LEFT JOIN found USING (id)
WHERE NOT is_deleted
