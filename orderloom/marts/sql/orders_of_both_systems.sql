-- All conformed orders. is_copy is null on a legacy order that an erased storefront note might have named.
SELECT 'storefront' AS source, *, false AS is_copy
FROM storefront_orders_conformed
UNION ALL BY NAME
SELECT 'legacy' AS source,
       * EXCLUDE (pv_refund_cents, ship_to_name, ship_to_address_1, ship_to_address_2, ship_to_city,
                  ship_to_zip),
       order_id::VARCHAR IN (SELECT ltrim(legacy_reference, ' ') FROM storefront_orders_conformed) AS is_copy
FROM legacy_orders_conformed
