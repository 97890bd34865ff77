-- Transactions without their redeliveries.
SELECT DISTINCT *, (100 * amount)::BIGINT AS amount_cents
FROM store_transactions
