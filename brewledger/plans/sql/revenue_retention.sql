-- Retention of subscribers against retention of revenue.
-- uses: subscription_months retention_curves
WITH cells AS (
    SELECT cohort_month, age, count(*) AS active, sum(contracted_mrr_eur + paused_mrr_eur) AS gross,
        sum(contracted_mrr_eur) AS billable
    FROM subscription_months WHERE NOT gifted AND is_active_eom GROUP BY ALL
), money AS (
    SELECT age, 100 * sum(gross) / nullif(sum(opening), 0) AS gross_pct,
        100 * sum(billable) / nullif(sum(opening), 0) AS billable_pct
    FROM cells JOIN (SELECT cohort_month, gross AS opening FROM cells WHERE age = 0 AND active >= 30)
        USING (cohort_month)
    GROUP BY age
), effects AS (
    SELECT age, 100 * retention AS logo_pct, gross_pct, billable_pct, logo_pct - gross_pct AS mix_effect_pp,
        gross_pct - billable_pct AS pause_effect_pp
    FROM retention_curves LEFT JOIN money USING (age) WHERE comparison = 'pauses' AND side = 'b'
)
SELECT *, (
    SELECT 100 * sum(pause_effect_pp) / nullif(sum(pause_effect_pp) + sum(mix_effect_pp), 0)
    FROM effects WHERE age BETWEEN 3 AND 18
) AS pause_share_pct
FROM effects
