-- Charges that follow an equal one on the same order within ten minutes.
WITH charges AS (
    SELECT *, lag(id) OVER same_charge AS previous_id,
           epoch_us(created_at) - epoch_us(lag(created_at) OVER same_charge) AS gap_micros
    FROM storefront_transactions
    WHERE kind = 'sale' AND status = 'success' AND test IS NOT TRUE AND amount > 0
    WINDOW same_charge AS (PARTITION BY order_id, amount, gateway ORDER BY created_at, id)
)
SELECT id AS transaction_id, previous_id, order_id, gateway, amount_cents,
       gap_micros // 1000000 AS gap_seconds
FROM charges
WHERE gap_micros <= 600 * 1000000
