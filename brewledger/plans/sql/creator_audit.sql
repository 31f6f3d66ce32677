-- Each influencer's cost, and the first year of the subscribers whom they reached.
-- uses: attribution_facts censor_window subscription_dim subscription_months
WITH kept AS (
    SELECT * FROM attribution_facts
    WHERE influencer_creator <> '' AND touchpoint_id IN (SELECT touchpoint_id FROM censor_window)
), firsts AS (
    SELECT customer_key, subscription_id FROM subscription_dim
    QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY start_date, subscription_id) = 1
), days AS (
    SELECT greatest(start_date, cancel_date) AS day FROM subscriptions UNION ALL SELECT ship_date FROM shipments
    UNION ALL SELECT event_date FROM subscription_events UNION ALL SELECT payment_date FROM payments
), years AS (
    SELECT subscription_id, bool_or(age = 12 AND is_active_eom) AS stayed, sum(recognized_eur) FILTER (age < 12) AS eur
    FROM subscription_months
    WHERE NOT gifted AND date_diff('month', cohort_month, (SELECT max(day) FROM days)) >= 12
    GROUP BY subscription_id HAVING bool_or(age = 0 AND is_active_eom)
), reached AS (
    SELECT * FROM (SELECT DISTINCT influencer_creator, customer_key FROM kept WHERE is_pre_conversion)
    JOIN firsts USING (customer_key) LEFT JOIN years USING (subscription_id)
)
SELECT influencer_creator, touches, weighted_cost_eur, count(customer_key) AS subscribers, count(stayed) AS starters,
    count(*) FILTER (stayed) AS retained_12m, 100 * avg(stayed::INT) AS retention_12m_pct, avg(eur) AS revenue_12m_eur
FROM (SELECT influencer_creator, count(*) AS touches, sum(weighted_cost_eur) AS weighted_cost_eur FROM kept GROUP BY 1)
LEFT JOIN reached USING (influencer_creator) GROUP BY ALL
