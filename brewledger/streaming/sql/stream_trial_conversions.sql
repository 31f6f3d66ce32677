-- The trials that converted.
-- uses: trial_conversions
SELECT order_id, customer_key, order_date, subscription_id, lag_days FROM trial_conversions WHERE is_trial_conversion
