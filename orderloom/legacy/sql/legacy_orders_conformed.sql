-- Legacy sales net of their refunds, with the storefront's statuses and tags.
SELECT s.order_id, s.member_id, s.member_status, s.bonus_period, s.entered_at AS created_at,
       s.posted_at AS processed_at, s.updated_at,
       CASE WHEN r.refunds > 0 AND s.invoice_cents = r.refund_cents THEN 'refunded'
            WHEN r.refunds > 0 AND s.invoice_cents > r.refund_cents THEN 'partially_refunded'
            ELSE 'paid' END AS financial_status,
       CASE s.order_status WHEN 1 THEN 'unfulfilled' WHEN 9 THEN 'cancelled'
            ELSE 'fulfilled' END AS fulfillment_status,
       CASE WHEN r.refunds = 0 AND s.order_source = 903 THEN ['Subscription_Order']
            WHEN r.refunds = 0 AND s.order_source = 905 THEN ['Enrollment_Order']
            ELSE [] END AS order_tags,
       r.refunds = 0 AND s.order_source = 915 AS redeemed_pop_up,
       s.retail_cents AS subtotal_cents, s.sales_tax_cents, s.discount_cents, s.shipping_cents,
       s.invoice_cents, r.* EXCLUDE (refunds), s.invoice_cents - r.refund_cents AS net_cents,
       s.ship_to_name, s.ship_to_address_1, s.ship_to_address_2, s.ship_to_city, s.ship_to_state,
       s.ship_to_zip
FROM legacy_orders_staged s,
LATERAL (
    SELECT count(*) AS refunds,
           coalesce(sum(x.retail_cents), 0)::BIGINT AS subtotal_refund_cents,
           coalesce(sum(x.discount_cents), 0)::BIGINT AS discount_refund_cents,
           coalesce(sum(x.sales_tax_cents), 0)::BIGINT AS sales_tax_refund_cents,
           coalesce(sum(x.shipping_cents), 0)::BIGINT AS shipping_refund_cents,
           coalesce(sum(x.pv_cents), 0)::BIGINT AS pv_refund_cents,
           coalesce(sum(x.invoice_cents), 0)::BIGINT AS refund_cents
    FROM legacy_orders_staged x
    WHERE x.original_order = s.order_id AND x.order_source = 904 AND x.order_status <> 9
) r
WHERE s.order_source <> 904
