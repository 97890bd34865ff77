-- Live legacy order headers with money in cents and real dates and times.
WITH clocked AS (
    SELECT *,
           CASE WHEN entry_time BETWEEN 0 AND 23999999
                THEN try_strptime(printf('%06d', entry_time // 100), '%H%M%S')::TIME END AS entry_clock,
           CASE WHEN post_time BETWEEN 0 AND 23999999
                THEN try_strptime(printf('%06d', post_time // 100), '%H%M%S')::TIME END AS post_clock
    FROM legacy_orders
    WHERE NOT is_deleted
)
SELECT order_number AS order_id, member_id, original_order, order_source, order_status, order_type,
       CASE WHEN regexp_full_match(bonus_period, '[0-9]{6}') AND bonus_period NOT LIKE '0000%'
            THEN try_cast(bonus_period[:4] || '-' || bonus_period[5:] || '-01' AS DATE) END AS bonus_period,
       entry_date + entry_clock AS entered_at,
       post_date + post_clock AS posted_at,
       last_update_time AS updated_at,
       (100 * price_1)::BIGINT AS retail_cents,
       (100 * price_2)::BIGINT AS pv_cents,
       (100 * price_3)::BIGINT AS taxable_cents,
       (100 * price_4)::BIGINT AS commissionable_cents,
       (100 * discount_amount)::BIGINT AS discount_cents,
       (100 * sales_tax)::BIGINT AS sales_tax_cents,
       (100 * freight_amount)::BIGINT AS shipping_cents,
       (100 * total_invoice)::BIGINT AS invoice_cents,
       member_status, member_rank, discount_percent, country_code, currency_code, language_code,
       email_address, ship_to.name AS ship_to_name, ship_to.address_1 AS ship_to_address_1,
       ship_to.address_2 AS ship_to_address_2, ship_to.city AS ship_to_city, ship_to.state AS ship_to_state,
       ship_to.zip AS ship_to_zip, ship_to.country AS ship_to_country, ship_to.phone AS ship_to_phone
FROM clocked
