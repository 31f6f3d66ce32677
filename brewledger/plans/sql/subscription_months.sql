-- The subscription by month panel.
-- uses: monthly_state subscription_dim infer_price_list clean_payments revenue_slices
WITH cash AS (
    SELECT subscription_id, month_start, sum(amount) FILTER (is_collected) AS collected,
        count(*) FILTER (is_collected) AS successes, sum(amount) FILTER (NOT is_collected) AS failed,
        count(*) FILTER (NOT is_collected) AS failures
    FROM clean_payments GROUP BY ALL
), shipped AS (
    SELECT subscription_id, date_trunc('month', ship_date)::DATE AS month_start, count(*) AS parcels,
        sum(quantity)::BIGINT AS units, sum(cost::DECIMAL(24, 6)) AS worth, count(*) FILTER (NOT on_time) AS late
    FROM shipments GROUP BY ALL
), earned AS (
    SELECT subscription_id, revenue_month AS month_start, twelfths FROM revenue_slices
)
SELECT subscription_id, month_start, cohort_month, age, customer_key, acquisition_channel, tier, plan_at_month,
    had_welcome_discount, gifted, is_active_eom, is_paused, is_active_net, is_churn_month, is_dunning_month,
    upgraded_events > 0 AS is_upgrade_month, downgraded_events > 0 AS is_downgrade_month,
    is_churn_month AND NOT is_involuntary_churn AS is_voluntary_churn,
    if(is_active_net, coalesce(monthly_price_eur, 0), 0) AS contracted_mrr_eur,
    if(is_paused, coalesce(monthly_price_eur, 0), 0) AS paused_mrr_eur,
    round(coalesce(collected, 0), 2)::DOUBLE AS collected_eur, coalesce(successes, 0) AS payments_collected,
    round(coalesce(failed, 0), 2)::DOUBLE AS failed_eur, coalesce(failures, 0) AS payments_failed,
    coalesce(sign(twelfths) * ((abs(twelfths) + 60000) // 120000) / 100, 0) AS recognized_eur,
    coalesce(parcels, 0) AS shipment_count, coalesce(units, 0) AS shipped_units,
    round(coalesce(worth, 0), 2)::DOUBLE AS shipped_eur, coalesce(late, 0) AS late_shipments
FROM monthly_state JOIN subscription_dim USING (subscription_id, cohort_month)
LEFT JOIN infer_price_list USING (tier, plan_at_month) LEFT JOIN cash USING (subscription_id, month_start)
LEFT JOIN earned USING (subscription_id, month_start) LEFT JOIN shipped USING (subscription_id, month_start)
