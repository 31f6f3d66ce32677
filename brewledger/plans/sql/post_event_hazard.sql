-- Cancellations after a downgrade, against subscriptions of like age without one.
-- uses: subscription_months
WITH downgrades AS (
    SELECT subscription_id, min(age) AS downgrade_age
    FROM subscription_months WHERE NOT gifted AND is_downgrade_month GROUP BY ALL
), typical AS (
    SELECT floor(median(downgrade_age))::INT FROM downgrades
), exposed AS (
    SELECT if(downgrade_age IS NULL, 'never_downgraded', 'after_downgrade') AS population, is_churn_month
    FROM subscription_months LEFT JOIN downgrades USING (subscription_id)
    WHERE NOT gifted AND age > coalesce(downgrade_age, (FROM typical))
)
SELECT population, (FROM typical) AS median_age, count(is_churn_month) AS months_at_risk,
    count(*) FILTER (is_churn_month) AS churned, churned / nullif(months_at_risk, 0) AS hazard
FROM (SELECT unnest(['after_downgrade', 'never_downgraded']) AS population) LEFT JOIN exposed USING (population)
GROUP BY population
