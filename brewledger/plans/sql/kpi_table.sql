-- The headline figures.
-- uses: growth_and_mix pause_rates cancel_reason_mix lost_sales treatment_ltv_cost rfm_scores blended_economics
SELECT kpi_id, kpi_value::DOUBLE AS kpi_value FROM (
    SELECT 'signups_12m', recent FROM growth_and_mix WHERE metric = 'signups'
    UNION ALL SELECT 'revenue_12m', recent FROM growth_and_mix WHERE metric = 'revenue_total'
    UNION ALL SELECT 'revenue_yoy', growth_pct FROM growth_and_mix WHERE metric = 'revenue_total'
    UNION ALL SELECT 'capsule_units_12m', recent FROM growth_and_mix WHERE metric = 'demand_total'
    UNION ALL SELECT 'capsule_units_total', history_total FROM growth_and_mix WHERE metric = 'demand_total'
    UNION ALL SELECT 'seasonal_flavors_share', coalesce(sum(share_pct), 0)
        FROM growth_and_mix WHERE metric = 'demand' AND starts_with(segment, 'seasonal_')
    UNION ALL SELECT 'revenue_last_month', sum(revenue_eur) FROM revenue_analysis WHERE month_start = DATE '2026-08-01'
    UNION ALL SELECT 'paused_august_pct', max(paused_pct)
        FROM pause_rates WHERE breakdown = 'calendar_month' AND bucket = 8
    UNION ALL SELECT 'involuntary_churn', coalesce(sum(cancelled), 0)
        FROM cancel_reason_mix WHERE cancel_reason = 'involuntary_payment_failure'
    UNION ALL SELECT 'payment_gap_cash_drop', max(drop_pct) FROM payment_gap WHERE is_payment_gap_month
    UNION ALL SELECT 'stockouts_detected', count(*) FROM lost_sales
    UNION ALL SELECT 'stockout_lost_sales', coalesce(sum(lost_eur), 0) FROM lost_sales
    UNION ALL SELECT 'subscriptions_analysed', count(*) FROM subscriptions
    UNION ALL SELECT 'retention_12m', 100 * max(retention)
        FROM retention_projections WHERE comparison = 'pauses' AND side = 'b' AND age = 12
    UNION ALL SELECT 'discount_ltv_cost', cost_per_subscription_eur FROM treatment_ltv_cost
    UNION ALL SELECT 'at_risk_customers', count(*) FROM rfm_scores WHERE segment = 'at_risk'
    UNION ALL SELECT 'touchpoints_total', count(*) FROM attribution_facts
    UNION ALL SELECT 'cac_loaded_max', max(cac_loaded_eur) FROM cac_ltv_analysis
    UNION ALL SELECT 'orphan_touch_pct', orphan_touch_pct FROM blended_economics
    UNION ALL SELECT 'untraced_pct', untraced_pct FROM blended_economics
    UNION ALL SELECT 'understatement_pct', understatement_pct FROM blended_economics
    UNION ALL SELECT 'marketing_intensity_pct', marketing_intensity_pct FROM blended_economics
) AS figures (kpi_id, kpi_value)
