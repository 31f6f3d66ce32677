-- One row per person.
-- uses: resolve_identity clean_customers subscription_dim subscription_months machine_order_facts shop_lines
WITH subscribing AS (
    SELECT customer_key, count(*) AS subscriptions, min(start_date) AS first_subscription_date,
        bool_or(status = 'active') AS active, bool_or(had_welcome_discount) AS discount, bool_or(gifted) AS gift,
        bool_or(is_involuntary_churn) AS involuntary
    FROM subscription_dim GROUP BY ALL
), paying AS (
    SELECT customer_key, sum(collected_eur::DECIMAL(24, 2)) AS collected, sum(recognized_eur::DECIMAL(24, 2)) AS earned,
        count(*) FILTER (is_active_net) AS billed, count(*) FILTER (is_paused) AS paused
    FROM subscription_months GROUP BY ALL
), equipped AS (
    SELECT customer_key, count(*) AS machines, round(sum(price_paid_eur::DECIMAL(24, 6)), 2) AS machine_spend,
        min(order_date) AS first_machine_date, bool_or(bundled_capsules_trial) AS trial,
        bool_or(is_trial_conversion) AS converted, min(lag_days) AS trial_lag_days
    FROM machine_order_facts GROUP BY ALL
), shopping AS (
    SELECT customer_key, count(DISTINCT order_id) AS visits, sum(line_amount_eur::DECIMAL(24, 2)) AS shop_spend,
        sum(quantity)::BIGINT AS units, min(order_date) AS first_shop_date, max(order_date) AS last_shop_date
    FROM shop_lines GROUP BY ALL
)
SELECT customer_key, first_signup_date, record_count, acquisition_channel, city AS home_store_city,
    coalesce(subscriptions, 0) AS subscription_count, first_subscription_date,
    active IS TRUE AS has_active_subscription, discount IS TRUE AS had_discount, gift IS TRUE AS had_gift,
    involuntary IS TRUE AS had_involuntary_churn, coalesce(collected, 0)::DOUBLE AS collected_eur,
    coalesce(earned, 0)::DOUBLE AS recognized_eur, coalesce(billed, 0) AS active_months,
    coalesce(paused, 0) AS paused_months, coalesce(machines, 0) AS machine_order_count,
    coalesce(machine_spend, 0)::DOUBLE AS machine_eur, first_machine_date, trial IS TRUE AS had_trial,
    converted IS TRUE AS had_trial_conversion, trial_lag_days, coalesce(visits, 0) AS shop_order_count,
    coalesce(shop_spend, 0)::DOUBLE AS shop_eur, coalesce(units, 0) AS shop_units, first_shop_date, last_shop_date,
    ((SELECT max(order_date) FROM shop_lines) - last_shop_date)::INT AS recency_days,
    (coalesce(collected, 0) + coalesce(machine_spend, 0) + coalesce(shop_spend, 0))::DOUBLE AS lifetime_revenue_eur
FROM resolve_identity JOIN clean_customers USING (customer_id) LEFT JOIN stores ON store_id = home_store_id
LEFT JOIN subscribing USING (customer_key) LEFT JOIN paying USING (customer_key)
LEFT JOIN equipped USING (customer_key) LEFT JOIN shopping USING (customer_key)
WHERE record_rank = 1
