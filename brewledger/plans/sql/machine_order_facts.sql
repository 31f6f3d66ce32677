-- Machine orders with person, model, discount and trial outcome.
-- uses: clean_orders resolve_identity trial_conversions
SELECT order_id, customer_key, order_date, order_month, channel, store_id, city AS store_city, machine_model_id,
    name AS machine_name, price AS list_price_eur, price_paid AS price_paid_eur,
    CASE WHEN price > 0 THEN 1 - price_paid / price ELSE 0 END AS discount_rate, bundled_capsules_trial,
    coalesce(is_trial_conversion, false) AS is_trial_conversion,
    coalesce(was_already_subscriber, false) AS was_already_subscriber,
    coalesce(matches_same_day, false) AS matches_same_day, subscription_id, lag_days
FROM clean_orders LEFT JOIN resolve_identity USING (customer_id) LEFT JOIN stores USING (store_id)
LEFT JOIN machines USING (machine_model_id) LEFT JOIN trial_conversions USING (order_id, customer_key, order_date)
WHERE table_name = 'machine_orders'
