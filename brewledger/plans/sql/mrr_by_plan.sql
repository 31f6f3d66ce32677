-- The mean recurring revenue of each plan's active months.
-- uses: subscription_months
SELECT plan_at_month, count(*) AS month_rows, count(DISTINCT subscription_id) AS subscription_count,
    avg(contracted_mrr_eur) AS mean_mrr_eur
FROM subscription_months WHERE is_active_eom AND plan_at_month IS NOT NULL GROUP BY plan_at_month
