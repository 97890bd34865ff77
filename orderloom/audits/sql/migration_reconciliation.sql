-- Storefront orders checked against their copies in the legacy system.
WITH claimed AS (
    SELECT order_id, legacy_reference, regexp_extract(legacy_reference, '[0-9]+')::BIGINT AS legacy_order_id
    FROM storefront_order_attributes
    WHERE regexp_full_match(legacy_reference, '[[:space:]]*[0-9]{1,18}[[:space:]]*')
)
SELECT c.order_id, c.legacy_order_id, count(*) OVER (PARTITION BY c.legacy_order_id) AS claims,
       s.invoice_cents, l.invoice_cents AS legacy_invoice_cents,
       CASE WHEN l.order_id IS NULL THEN 'missing'
            WHEN claims > 1 THEN 'claimed_twice'
            WHEN ltrim(c.legacy_reference, ' ') <> c.legacy_order_id::VARCHAR THEN 'not_excluded'
            WHEN s.invoice_cents IS DISTINCT FROM l.invoice_cents THEN 'amount_differs'
            ELSE 'matched' END AS finding
FROM claimed c
JOIN storefront_order_amounts s ON s.order_id = c.order_id
LEFT JOIN legacy_orders_conformed l ON l.order_id = c.legacy_order_id
