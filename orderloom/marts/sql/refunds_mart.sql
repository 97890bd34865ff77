-- The refund payments of both systems.
SELECT 'storefront' AS source, * EXCLUDE (transaction_id) FROM storefront_refunds
UNION ALL BY NAME
SELECT 'legacy' AS source, * EXCLUDE (refund_order_id) FROM legacy_refunds
