-- The touches whose journeys had time to finish.
-- uses: attribution_facts
SELECT touchpoint_id, customer_key, channel, touchpoint_date, cost_eur, weighted_cost_eur,
    first_subscription_date IS NOT NULL AS is_converter,
    CASE WHEN customer_key IS NULL THEN 'orphan' WHEN touchpoint_date > first_subscription_date THEN 'post_conversion'
        ELSE 'journey' END AS touch_role
FROM attribution_facts WHERE greatest(touchpoint_date, first_subscription_date) <= DATE '2026-05-31'
