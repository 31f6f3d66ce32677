-- Gifted, discounted and plain subscriptions.
-- uses: subscription_dim
SELECT CASE WHEN gifted THEN 'gifted' WHEN had_welcome_discount THEN 'discounted' ELSE 'plain' END AS population,
    count(*) AS subscription_count, count(*) FILTER (status = 'cancelled') AS cancelled,
    count(*) FILTER (is_right_censored) AS censored, avg(observed_days) AS mean_observed_days,
    100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM subscription_dim GROUP BY population
