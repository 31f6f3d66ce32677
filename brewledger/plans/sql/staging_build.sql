-- How often each value occurs in the classified columns of the staging layer.
-- uses: clean_customers clean_touches clean_orders clean_payments
SELECT table_name, column_name, staged_value, count(*) AS row_count
FROM (
    SELECT 'customers', 'acquisition_channel', acquisition_channel FROM clean_customers
    UNION ALL SELECT 'marketing_touchpoints', 'channel', channel FROM clean_touches
    UNION ALL SELECT table_name, 'channel', channel FROM clean_orders
    UNION ALL SELECT 'payments', 'is_collected', is_collected::VARCHAR FROM clean_payments
    UNION ALL
    SELECT 'subscriptions', 'is_involuntary_churn',
        coalesce(cancel_reason = 'involuntary_payment_failure', false)::VARCHAR
    FROM subscriptions
    UNION ALL
    SELECT 'subscription_events', 'event_family',
        CASE WHEN event_type IN ('paused', 'resumed') THEN 'lifecycle_pause'
            WHEN event_type IN ('upgraded', 'downgraded') THEN 'plan_change'
            WHEN event_type IN ('payment_failed', 'payment_retried_ok') THEN 'dunning'
            WHEN event_type = 'cancelled' THEN 'churn' ELSE 'creation' END
    FROM (SELECT DISTINCT * FROM subscription_events)
) AS staged (table_name, column_name, staged_value)
GROUP BY ALL
