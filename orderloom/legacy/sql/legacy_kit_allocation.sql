-- The price of each legacy kit sold, spread over its components.
SELECT * EXCLUDE (is_refund, original_order, quantity_returned)
FROM legacy_kit_shares
WHERE NOT is_refund
