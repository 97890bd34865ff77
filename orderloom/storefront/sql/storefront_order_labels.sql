-- Each live order's types, buyer status and qualifying volume.
SELECT o.id AS order_id,
       [replace(tag, ' ', '_')
        FOR tag IN ['Enrollment Order', 'Subscription First Order', 'Subscription Recurring Order']
        IF list_contains(o.tags, tag)] AS order_tags,
       coalesce(list_contains(o.tags, 'Pop-Up Code'), false) AS redeemed_pop_up,
       (SELECT max(meta_value[1])
        FROM store_metafields
        WHERE owner_id = o.id AND meta_value IN ('Affiliate Order', 'Consumer Order', 'Distributor Order')
       ) AS member_status,
       (SELECT coalesce(max(100 * round(try_cast(meta_value AS DECIMAL(36, 22)), 2)), 0)::BIGINT
        FROM store_metafields
        WHERE owner_id = o.id AND meta_key = 'pv_qualifying_amount'
          AND regexp_full_match(meta_value, ' *-?[0-9]{1,12}([.][0-9]+)? *')
       ) AS pv_cents
FROM store_orders o
WHERE NOT o.is_deleted
