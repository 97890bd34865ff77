-- Storefront customers, completed from their legacy member record.
WITH numbered AS (
    SELECT *,
           nullif(regexp_extract(member_ref, '^ *([0-9]{1,18}) *$', 1), '')::BIGINT AS member_id,
           nullif(regexp_extract(sponsor_ref, '^ *([0-9]{1,18}) *$', 1), '')::BIGINT AS sponsor_id
    FROM storefront_customers
)
SELECT c.customer_id, c.member_id, if(c.sponsor_ref IS NULL, m.sponsor_id, c.sponsor_id) AS sponsor_id,
       coalesce(c.member_status, m.member_status) AS member_status, m.member_name,
       m.email_address AS legacy_email,
       c.* EXCLUDE (customer_id, member_ref, sponsor_ref, member_status, member_id, sponsor_id)
FROM numbered c
LEFT JOIN legacy_members_staged m ON m.member_id = c.member_id
