-- Each month's change in recurring revenue, by its cause.
-- uses: subscription_months
WITH changes AS (
    SELECT now.month_start, now.contracted_mrr_eur::DECIMAL(24, 2) AS mrr,
        mrr - coalesce(was.contracted_mrr_eur, 0)::DECIMAL(24, 2) AS change,
        CASE WHEN now.age = 0 THEN 'new' WHEN now.is_churn_month THEN 'churned' WHEN now.is_paused THEN 'paused'
            WHEN was.is_paused THEN 'resumed' WHEN change > 0 THEN 'expansion' ELSE 'contraction' END AS cause
    FROM subscription_months now
    LEFT JOIN subscription_months was ON was.subscription_id = now.subscription_id AND was.age = now.age - 1
), months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM subscription_months
)
SELECT month_start, coalesce(lag(sum(mrr)) OVER (ORDER BY month_start), 0)::DOUBLE AS opening_mrr_eur,
    sum(if(cause = 'new', change, 0))::DOUBLE AS new_eur,
    sum(if(cause = 'churned', change, 0))::DOUBLE AS churned_eur,
    sum(if(cause = 'paused', change, 0))::DOUBLE AS paused_eur,
    sum(if(cause = 'resumed', change, 0))::DOUBLE AS resumed_eur,
    sum(if(cause = 'expansion', change, 0))::DOUBLE AS expansion_eur,
    sum(if(cause = 'contraction', change, 0))::DOUBLE AS contraction_eur,
    coalesce(sum(mrr), 0)::DOUBLE AS closing_mrr_eur
FROM months LEFT JOIN changes USING (month_start) GROUP BY month_start
