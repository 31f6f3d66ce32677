-- One row per subscription.
-- uses: resolve_identity clean_customers
WITH horizon AS (
    SELECT last_day(max(day)) AS last_day FROM (
        SELECT unnest([start_date, cancel_date]) AS day FROM subscriptions
        UNION ALL SELECT event_date FROM subscription_events
        UNION ALL SELECT payment_date FROM payments
        UNION ALL SELECT ship_date FROM shipments
    )
)
SELECT subscription_id, customer_id, customer_key, acquisition_channel, home_store_id, plan AS current_plan, tier,
    status, start_date::DATE AS start_date, date_trunc('month', start_date)::DATE AS cohort_month,
    cancel_date::DATE AS cancel_date, cancel_reason, had_welcome_discount, gifted,
    coalesce(cancel_reason = 'involuntary_payment_failure', false) AS is_involuntary_churn,
    cancel_date IS NULL AS is_right_censored,
    (coalesce(cancel_date::DATE, (FROM horizon)) - start_date::DATE)::INT AS observed_days
FROM subscriptions LEFT JOIN resolve_identity USING (customer_id) LEFT JOIN clean_customers USING (customer_id)
