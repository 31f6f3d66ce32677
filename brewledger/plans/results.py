"""DDL schemas for all results exported as JSON or CSV. Downstream consumers depend on these."""

RESULT_SCHEMAS = {
    "subscriber_analysis": """month_start date, live bigint, active_eom bigint, active_net bigint, paused bigint,
        signups bigint, trend double, seasonal double, is_outlier boolean, outlier_sigmas double""",
    "subscriber_components": """month_start date, observed double, trend double, seasonal double, residual double,
        adjusted double""",
    "pause_gaps": "month_start date, active_eom bigint, active_net bigint, gap bigint",
    "subscriber_noise": "year int, residual_sd double",
    "revenue_analysis": """month_start date, revenue_channel string, revenue_eur double, month_total_eur double,
        share_pct double, is_payment_gap_month boolean""",
    "payment_gap": """month_start date, contracted_mrr_eur double, collected_eur double, recognized_eur double,
        payments_collected bigint, active_net bigint, collected_per_active double, mrr_per_active double,
        payments_per_active double, cash_ratio double, median_ratio double, drop_pct double, low_rank int,
        is_payment_gap_month boolean""",
    "grain_check": """line_count bigint, order_count bigint, line_sum_eur double, order_sum_eur double,
        naive_sum_eur double, inflation double, mismatched_orders bigint""",
    "demand_analysis": """flavor string, month_start date, is_seasonal boolean, shop_units bigint,
        shipped_units bigint, units_observed bigint, units_lost double, units double, has_stockout boolean""",
    "demand_total": "month_start date, units double",
    "detect_stockouts": """flavor string, start_date date, end_date date, reference_days int, expected_lines double,
        unit_share double, expected_units double, shipped_ratio double, p_adjusted double, is_stockout boolean""",
    "lost_sales": """stockout_id string, flavor string, start_date date, end_date date, run_days int,
        lost_units double, avg_price_eur double, lost_eur double, revenue_share_pct double, shipped_ratio double""",
    "seasonal_index": """flavor string, month_of_year int, demand_index double, index_log2 double, peak_month int,
        trough_month int, amplitude double""",
    "cohort_analysis": """acquisition_channel string, subscription_count bigint, arpu_eur double,
        expected_months double, retention_12m_pct double, retention_24m_pct double, ltv_projected_eur double,
        ltv_observed_eur double, ltv_mature_eur double""",
    "project_retention": """acquisition_channel string, age int, retention double, is_extrapolated boolean,
        last_reliable_age int, tail_hazard double""",
    "cohort_matrix": """cohort_month date, age int, cohort_size bigint, retained bigint, retention_pct double,
        year_mean_pct double, is_best boolean, is_worst boolean""",
    "attribution_analysis": """channel string, model string, credit_pct double, conversions double,
        attributable_cost_eur double, orphan_cost_eur double, is_paid boolean, cac_eur double, cac_loaded_eur double,
        credit_spread_pp double""",
    "markov_transitions": "from_state string, to_state string, transitions bigint, probability double",
    "markov_credit": """channel string, path_count bigint, converter_count bigint, base_probability double,
        unsettled double, removed_probability double, removal_effect double, credit_pct double""",
    "attribution_gap": """channel string, touches bigint, orphan_touches bigint, orphan_pct double,
        attributable_cost_eur double, orphan_cost_eur double, total_cost_eur double, is_paid boolean, cac_eur double,
        cac_loaded_eur double, cac_uplift_pct double""",
    "cac_ltv_analysis": """channel string, is_priced boolean, conversions double, cac_eur double,
        cac_loaded_eur double, subscription_count bigint, arpu_eur double, expected_months double,
        ltv_projected_eur double, ltv_mature_eur double, ratio double, payback_months double, margin_eur double,
        breakeven_margin_pct double, verdict string, is_cheapest boolean, is_best boolean""",
    "scenario_table": """channel string, scenario_id string, scenario_group string, ratio double, ratio_rank int,
        rank_changes boolean, variation double, is_reference boolean""",
    "opportunity_sizes": "figure_id string, figure_value double, unit string",
    "kpi_table": "kpi_id string, kpi_value double",
    "cover": "kpi_id string, kpi_value double, unit string, period_start date, period_end date",
}
