-- The price of each legacy kit returned, spread over its components.
SELECT * EXCLUDE (is_refund, head_line_id)
FROM legacy_kit_shares
WHERE is_refund
