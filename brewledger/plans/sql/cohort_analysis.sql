-- Lifetime value per acquisition channel.
-- uses: subscription_months project_retention
WITH paid AS (
    SELECT * FROM subscription_months WHERE NOT gifted AND acquisition_channel IS NOT NULL
), lives AS (
    SELECT acquisition_channel, count(*) AS subscription_count, avg(total) AS ltv_observed_eur,
        avg(total) FILTER (oldest >= 12) AS ltv_mature_eur
    FROM (
        SELECT acquisition_channel, sum(recognized_eur) AS total, max(age) AS oldest
        FROM paid GROUP BY acquisition_channel, subscription_id
    )
    GROUP BY ALL
), income AS (
    SELECT acquisition_channel, avg(recognized_eur) FILTER (is_active_eom) AS arpu_eur FROM paid GROUP BY ALL
), expected AS (
    SELECT acquisition_channel, sum(retention) AS expected_months,
        100 * max(retention) FILTER (age = 12) AS retention_12m_pct,
        100 * max(retention) FILTER (age = 24) AS retention_24m_pct
    FROM project_retention GROUP BY ALL
)
SELECT acquisition_channel, subscription_count, arpu_eur, expected_months, retention_12m_pct, retention_24m_pct,
    arpu_eur * expected_months AS ltv_projected_eur, ltv_observed_eur, ltv_mature_eur
FROM lives JOIN income USING (acquisition_channel) LEFT JOIN expected USING (acquisition_channel)
