-- Retention per cohort and age.
-- uses: subscription_months
WITH cells AS (
    SELECT cohort_month, age, count(*) FILTER (is_active_eom) AS retained
    FROM subscription_months WHERE NOT gifted GROUP BY ALL
), rates AS (
    SELECT cohort_month, age, first_value(retained) OVER (PARTITION BY cohort_month ORDER BY age) AS cohort_size,
        retained, 100 * retained / nullif(cohort_size, 0) AS retention_pct
    FROM cells QUALIFY cohort_size >= 30
)
SELECT *, avg(retention_pct) OVER (PARTITION BY age, year(cohort_month)) AS year_mean_pct,
    row_number() OVER (PARTITION BY age ORDER BY retention_pct DESC, cohort_month) = 1 AS is_best,
    row_number() OVER (PARTITION BY age ORDER BY retention_pct, cohort_month) = 1 AS is_worst
FROM rates
