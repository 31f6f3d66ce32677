-- Machine trials in one row.
-- uses: trial_conversions
SELECT (SELECT count(*) FROM machine_orders) AS order_count,
    (SELECT count(*) FROM machine_orders WHERE bundled_capsules_trial) AS trial_orders,
    (SELECT avg(price_paid) FROM machine_orders) AS mean_price_eur,
    count(*) FILTER (matches_same_day AND is_trial_conversion) AS true_positives,
    count(*) FILTER (matches_same_day AND NOT is_trial_conversion) AS false_positives,
    count(*) FILTER (NOT matches_same_day AND is_trial_conversion) AS false_negatives,
    count(*) FILTER (NOT matches_same_day AND NOT is_trial_conversion) AS true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS same_day_precision,
    true_positives / nullif(true_positives + false_negatives, 0) AS same_day_recall,
    min(lag_days)::DOUBLE AS lag_min, quantile_cont(lag_days, 0.1) AS lag_p10,
    quantile_cont(lag_days, 0.5) AS lag_median, quantile_cont(lag_days, 0.9) AS lag_p90
FROM trial_conversions
