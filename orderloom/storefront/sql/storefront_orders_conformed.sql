-- The everyday columns of the wide storefront order.
SELECT o.id AS order_id, o.order_number, o.customer_id, m.member_id,
       date_trunc('month', o.created_at)::DATE AS bonus_period,
       timezone('America/Boise', timezone('UTC', o.created_at)) AS created_at,
       timezone('America/Boise', timezone('UTC', o.processed_at)) AS processed_at,
       timezone('America/Boise', timezone('UTC', o.updated_at)) AS updated_at,
       timezone('America/Boise', timezone('UTC', o.cancelled_at)) AS cancelled_at,
       o.financial_status, o.fulfillment_status, amounts.* EXCLUDE (order_id), refunds.subtotal_refund_cents,
       refunds.sales_tax_refund_cents, refunds.shipping_refund_cents, labels.* EXCLUDE (order_id),
       notes.party_id, notes.host_id, notes.legacy_reference,
       o.shipping_address.province_code AS ship_to_state, o.billing_address.province_code AS bill_to_state,
       o.test
FROM store_orders o
JOIN storefront_order_amounts amounts ON amounts.order_id = o.id
JOIN storefront_order_refund_amounts refunds ON refunds.order_id = o.id
JOIN storefront_order_labels labels ON labels.order_id = o.id
JOIN storefront_order_attributes notes ON notes.order_id = o.id
LEFT JOIN members_mart m ON m.customer_id = o.customer_id
