-- Storefront orders whose payments differ from their lines, discounts, shipping and taxes.
WITH expected AS (
    SELECT order_id, invoice_cents,
           list_sum([c.amount FOR c IN discount_codes IF c.code_type IS DISTINCT FROM 'shipping']) AS codes,
           subtotal_cents + sales_tax_cents + shipping_cents + shipping_tax_cents AS charges
    FROM storefront_order_amounts
    JOIN store_orders ON id = order_id
)
SELECT order_id, charges - coalesce(100 * codes, 0)::BIGINT AS expected_cents, invoice_cents,
       invoice_cents - expected_cents AS difference_cents,
       CASE WHEN invoice_cents = 0 THEN 'unpaid' WHEN difference_cents > 0 THEN 'overpaid'
            ELSE 'underpaid' END AS finding
FROM expected
WHERE difference_cents <> 0
