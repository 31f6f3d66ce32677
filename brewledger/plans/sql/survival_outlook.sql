-- Each subscription active at the cutoff, scored from a recency-weighted curve.
-- uses: subscription_months
WITH known AS (
    SELECT * FROM subscription_months WHERE NOT gifted AND month_start <= DATE '2026-02-01'
), cells AS (
    SELECT cohort_month, age, count(*) FILTER (is_active_eom) AS active FROM known GROUP BY ALL
), cohorts AS (
    SELECT cohort_month, active AS size, pow(0.5, date_diff('month', cohort_month, max(cohort_month) OVER ()) / 12) AS w
    FROM cells WHERE age = 0 AND active >= 10
), ages AS (
    SELECT age, sum(w * active) / sum(w * size) AS level FROM cells JOIN cohorts USING (cohort_month) GROUP BY age
), curve AS (
    SELECT list(level ORDER BY age) AS levels, max(age) AS last_age,
        coalesce(list_avg((list(hazard ORDER BY age DESC) FILTER (hazard IS NOT NULL))[:6]), 0) AS tail
    FROM (SELECT *, 1 - level / nullif(lag(level) OVER (ORDER BY age), 0) AS hazard FROM ages)
)
SELECT subscription_id, age,
    greatest(levels[least(age, last_age) + 1] * pow(1 - tail, greatest(age - last_age, 0)), 1e-6) AS retention_now,
    greatest(levels[least(age + 6, last_age) + 1] * pow(1 - tail, greatest(age + 6 - last_age, 0)), 1e-6)
        AS retention_ahead,
    retention_ahead / retention_now AS survival_ratio
FROM known JOIN curve ON last_age IS NOT NULL WHERE month_start = DATE '2026-02-01' AND is_active_eom
