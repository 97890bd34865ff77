-- Revenue per bonus period, system and buyer status, with subtotals.
SELECT level::INTEGER AS rollup_level,
       if(level < 3, coalesce(strftime(bonus_period, '%Y-%m'), 'unknown'), 'all') AS period,
       if(level < 2, source, 'all') AS source,
       if(level < 1, coalesce(member_status, 'unknown'), 'all') AS member_status,
       count(*) AS order_count, count(DISTINCT member_id) AS buyer_count,
       coalesce(sum(discount_cents), 0)::BIGINT AS discount_cents,
       coalesce(sum(invoice_cents), 0)::BIGINT AS invoice_cents,
       coalesce(sum(refund_cents), 0)::BIGINT AS refund_cents,
       coalesce(sum(net_cents), 0)::BIGINT AS net_cents
FROM (SELECT *, unnest(range(4)) AS level FROM processed_orders_mart)
GROUP BY ALL
