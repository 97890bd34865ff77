-- Which legacy sales are copies; only an erased note gives a null reference.
WITH written AS (
    SELECT ltrim(legacy_reference, ' ') AS text
    FROM storefront_order_attributes
),
judged AS (
    SELECT order_id,
           (SELECT count(*) FROM written WHERE text = order_id::VARCHAR) AS reference_count,
           order_id::VARCHAR IN (SELECT text FROM written) AS copied
    FROM legacy_orders_staged
    WHERE order_source <> 904
)
SELECT *, copied IS FALSE AS kept_strict, copied IS NOT TRUE AS kept_null_safe
FROM judged
