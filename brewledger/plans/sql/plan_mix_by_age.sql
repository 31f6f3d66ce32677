-- The mix of plans among active subscriptions by age.
-- uses: subscription_months
SELECT age, plan_at_month, count(*) AS subscription_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY age) AS share_pct, avg(contracted_mrr_eur) AS mean_mrr_eur
FROM subscription_months WHERE NOT gifted AND is_active_eom AND plan_at_month IS NOT NULL GROUP BY age, plan_at_month
