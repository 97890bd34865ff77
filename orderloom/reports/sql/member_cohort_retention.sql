-- Each monthly cohort of buying members, followed through the later periods.
WITH cohorts AS (
    SELECT member_id, min(bonus_period) AS cohort_period,
           count(*) OVER (PARTITION BY min(bonus_period)) AS cohort_size
    FROM member_period_volume
    GROUP BY member_id
)
SELECT cohort_period, date_diff('month', cohort_period, bonus_period)::INTEGER AS months_since, cohort_size,
       count(*) AS active_members, sum(net_cents)::BIGINT AS net_cents, count(*) / cohort_size AS retention
FROM member_period_volume
JOIN cohorts USING (member_id)
GROUP BY cohort_period, months_since, cohort_size
