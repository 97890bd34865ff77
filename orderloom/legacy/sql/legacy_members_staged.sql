-- Legacy member records, once each.
SELECT DISTINCT member_id, sponsor_id, member_name, email_address, member_status
FROM legacy_members
