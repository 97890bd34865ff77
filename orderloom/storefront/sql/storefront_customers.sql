-- Live customers with member ids, status, site tags and default address as columns.
WITH fields AS (
    SELECT owner_id AS id,
           max(meta_value) FILTER (meta_key = 'LegacyID') AS member_ref,
           max(meta_value) FILTER (meta_key = 'MentorID') AS sponsor_ref,
           max(meta_value) FILTER (meta_key = 'distributor_status') AS member_status
    FROM store_metafields
    WHERE owner_resource IN ('customer', 'CUSTOMER')
    GROUP BY owner_id
),
labelled AS (
    SELECT id, label,
           split_part(ltrim(tag[instr(lower(tag), label) + len(label):], E' \t\n\r\f' || chr(11)), '"', 1) AS text
    FROM store_customers, unnest(tags) AS tags(tag), unnest(['site:', 'partner_site:']) AS labels(label)
    WHERE contains(lower(tag), label)
),
homes AS (
    SELECT *, list_filter(addresses, lambda address: address.is_default)[1] AS home
    FROM store_customers
    WHERE NOT is_deleted
)
SELECT id AS customer_id, member_ref, sponsor_ref, member_status, email, first_name, last_name,
       (SELECT max(text) FROM labelled WHERE labelled.id = homes.id AND label = 'site:') AS site,
       (SELECT max(text) FROM labelled WHERE labelled.id = homes.id AND label <> 'site:') AS partner_site,
       note, phone, verified_email, lower(consent_state) AS consent_state,
       lower(consent_opt_in_level) AS consent_opt_in_level, consent_updated_at, home.address_1,
       home.address_2, home.city, home.province_code AS state, home.country_code, home.zip, home.latitude,
       home.longitude, created_at, updated_at, metafield
FROM homes
LEFT JOIN fields USING (id)
