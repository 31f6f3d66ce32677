-- Pauses by calendar month, by age and overall.
-- uses: subscription_months
SELECT breakdown, bucket::INT AS bucket, count(*) AS month_rows, count(*) FILTER (is_paused) AS paused_rows,
    count(DISTINCT subscription_id) FILTER (is_paused) AS paused_subscriptions,
    100 * paused_rows / month_rows AS paused_pct, sum(paused_mrr_eur) AS paused_mrr_eur,
    100 * sum(paused_mrr_eur) / nullif(sum(contracted_mrr_eur + paused_mrr_eur), 0) AS paused_mrr_pct
FROM (
    SELECT 'calendar_month' AS breakdown, month(month_start) AS bucket, * FROM subscription_months
    UNION ALL SELECT 'age', age, * FROM subscription_months WHERE NOT gifted AND is_active_eom
    UNION ALL SELECT 'overall', 0, * FROM subscription_months WHERE NOT gifted
)
GROUP BY breakdown, bucket
