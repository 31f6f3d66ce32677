-- The day on which each person first subscribed.
-- uses: subscription_dim
SELECT customer_key, min(start_date) AS first_subscription_date
FROM subscription_dim WHERE customer_key IS NOT NULL GROUP BY customer_key
