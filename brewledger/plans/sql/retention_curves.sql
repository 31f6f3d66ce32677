-- Every observed curve, named by a comparison and a side: one per channel, and the four pairs that are compared.
-- uses: subscription_months trial_conversions
WITH paid AS (
    SELECT * FROM subscription_months WHERE NOT gifted
), converts AS (
    SELECT subscription_id FROM trial_conversions WHERE is_trial_conversion
), members (comparison, side, min_cohort, cohort_month, age, is_active) AS (
    SELECT 'channel', acquisition_channel, 10, cohort_month, age, is_active_eom FROM paid
    UNION ALL SELECT 'pauses', 'a', 30, cohort_month, age, is_active_net FROM paid
    UNION ALL SELECT unnest(['pauses', 'gift']), 'b', 30, cohort_month, age, is_active_eom FROM paid
    UNION ALL SELECT 'gift', 'a', 5, cohort_month, age, is_active_eom FROM subscription_months WHERE gifted
    UNION ALL SELECT 'discount', if(had_welcome_discount, 'a', 'b'), 30, cohort_month, age, is_active_eom FROM paid
    UNION ALL
    SELECT 'machine', 'a', 5, cohort_month, age, is_active_eom FROM paid SEMI JOIN converts USING (subscription_id)
    UNION ALL
    SELECT 'machine', 'b', 30, cohort_month, age, is_active_eom FROM paid ANTI JOIN converts USING (subscription_id)
), cells AS (
    SELECT * EXCLUDE (is_active), count(*) FILTER (is_active) AS active FROM members GROUP BY ALL
), cohorts AS (
    SELECT comparison, side, cohort_month, active AS size FROM cells WHERE age = 0 AND active >= min_cohort
), curves AS (
    SELECT comparison, side, age, count(*) AS cohort_count, sum(size)::BIGINT AS starters,
        sum(active)::BIGINT AS retained, retained / starters AS retention
    FROM cells JOIN cohorts USING (comparison, side, cohort_month) GROUP BY comparison, side, age
)
SELECT *, 1 - retention / nullif(lag(retention) OVER (PARTITION BY comparison, side ORDER BY age), 0) AS hazard
FROM curves
