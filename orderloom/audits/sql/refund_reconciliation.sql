-- What each storefront refund promises beside what was paid back.
WITH due AS (
    SELECT id AS refund_id,
           coalesce(list_sum([coalesce(l.subtotal, 0) + coalesce(l.total_tax, 0) FOR l IN line_refunds]), 0)
           - coalesce(list_sum([coalesce(a.amount, 0) + coalesce(a.tax_amount, 0) FOR a IN adjustments]), 0)
               AS dollars
    FROM store_refunds
),
paid AS (
    SELECT refund_id, count(*) AS payments, sum(amount_cents) AS cents
    FROM storefront_transactions
    WHERE kind = 'refund' AND status = 'success' AND refund_id IS NOT NULL
    GROUP BY refund_id
)
SELECT refund_id, (100 * dollars)::BIGINT AS due_cents, coalesce(payments, 0) AS payment_count,
       coalesce(cents, 0)::BIGINT AS paid_cents,
       CASE WHEN dollars IS NULL THEN 'no_header' WHEN payments IS NULL THEN 'no_payment'
            WHEN paid_cents = due_cents THEN 'matched' ELSE 'differs' END AS finding
FROM due
FULL JOIN paid USING (refund_id)
