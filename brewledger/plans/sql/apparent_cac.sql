-- Monthly spend over first-time subscribers.
-- uses: clean_touches first_subscriptions
WITH spend AS (
    SELECT date_trunc('month', touchpoint_at)::DATE AS month_start, count(*) AS touches, sum(cost) AS cost_eur
    FROM clean_touches GROUP BY ALL
), newcomers AS (
    SELECT date_trunc('month', first_subscription_date)::DATE AS month_start, count(*) AS signups
    FROM first_subscriptions GROUP BY ALL
)
SELECT *, cost_eur / signups AS apparent_cac_eur,
    avg(cost_eur / signups) FILTER (month_start BETWEEN DATE '2026-01-01' AND DATE '2026-04-01') OVER ()
        AS baseline_cac_eur,
    100 * (apparent_cac_eur / nullif(baseline_cac_eur, 0) - 1) AS vs_baseline_pct,
    month_start > DATE '2026-05-31' AS is_censored
FROM spend JOIN newcomers USING (month_start)
