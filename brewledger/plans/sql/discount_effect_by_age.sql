-- Cancellations and revenue by age, with and without the welcome discount.
-- uses: subscription_months
WITH ages AS (
    SELECT age, count(*) FILTER (treated AND active) AS treated_active,
        count(*) FILTER (NOT treated AND active) AS control_active,
        count(*) FILTER (treated AND is_churn_month) AS treated_churned,
        count(*) FILTER (NOT treated AND is_churn_month) AS control_churned,
        treated_churned / nullif(treated_active, 0) AS treated_hazard,
        control_churned / nullif(control_active, 0) AS control_hazard,
        round_even(
            (treated_churned * control_active - control_churned * nullif(treated_active, 0))
                / nullif(control_active, 0), 0
        )::BIGINT AS excess_churn,
        NULL AS spike_pct,
        avg(contracted_mrr_eur) FILTER (treated AND active) AS treated_mrr_eur,
        avg(contracted_mrr_eur) FILTER (NOT treated AND active) AS control_mrr_eur,
        avg(recognized_eur) FILTER (treated AND active) AS treated_recognized_eur,
        avg(recognized_eur) FILTER (NOT treated AND active) AS control_recognized_eur,
        100 * (treated_recognized_eur / nullif(control_recognized_eur, 0) - 1) AS recognized_gap_pct
    FROM (SELECT *, had_welcome_discount AS treated, is_active_eom AS active FROM subscription_months WHERE NOT gifted)
    GROUP BY age
)
SELECT * REPLACE ((
    SELECT 100 * sum(excess_churn) FILTER (age IN (1, 2)) / nullif(max(treated_active) FILTER (age = 0), 0) FROM ages
) AS spike_pct)
FROM ages
