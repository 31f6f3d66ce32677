-- The lifetime value that the welcome discount costs.
-- uses: subscription_months retention_projections
WITH inputs AS (
    SELECT sum(retention) FILTER (side = 'a') AS months_discounted, sum(retention) FILTER (side = 'b') AS months_plain,
        months_plain - months_discounted AS gap_months,
        (SELECT avg(recognized_eur) FROM subscription_months WHERE NOT gifted AND is_active_eom) AS arpu_eur,
        (SELECT count(*) FROM subscriptions WHERE NOT gifted AND had_welcome_discount) AS discounted_count
    FROM retention_projections WHERE comparison = 'discount'
)
SELECT *, gap_months * arpu_eur AS cost_per_subscription_eur,
    cost_per_subscription_eur * discounted_count AS total_cost_eur
FROM inputs
