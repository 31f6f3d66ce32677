-- Cost, value and payback of the whole business.
-- uses: first_subscriptions journey_paths channel_costs cac_ltv_analysis attribution_facts revenue_analysis
WITH inputs AS (
    SELECT (SELECT count(*) FROM first_subscriptions WHERE first_subscription_date <= DATE '2026-05-31') AS signups,
        (SELECT count(*) FROM journey_paths WHERE is_converter) AS attributed,
        (SELECT 100 * sum(orphan_touches) / sum(touches) FROM channel_costs) AS orphan_touch_pct,
        (SELECT coalesce(sum(attributable_cost_eur), 0) FROM channel_costs) AS traced_cost,
        (SELECT coalesce(sum(total_cost_eur), 0) FROM channel_costs) AS censored_cost,
        (SELECT coalesce(sum(weighted_cost_eur), 0) FROM attribution_facts) AS all_cost,
        (SELECT sum(revenue_eur) FROM revenue_analysis) AS all_revenue,
        sum(ltv_projected_eur * conversions) / sum(conversions) FILTER (ltv_projected_eur IS NOT NULL) AS ltv,
        max(payback_months) AS slowest,
        first(channel ORDER BY payback_months DESC, channel) FILTER (payback_months IS NOT NULL) AS slowest_channel
    FROM cac_ltv_analysis WHERE is_priced
)
SELECT signups, attributed, 100 * (1 - attributed / nullif(signups, 0)) AS untraced_pct, orphan_touch_pct,
    traced_cost / nullif(attributed, 0) AS cac_eur, censored_cost / nullif(signups, 0) AS cac_loaded_eur,
    100 * (cac_loaded_eur / nullif(cac_eur, 0) - 1) AS understatement_pct, ltv AS ltv_weighted_eur,
    ltv / nullif(cac_loaded_eur, 0) AS ratio, slowest AS slowest_payback_months, slowest_channel,
    slowest <= 12 AS within_target, 100 * all_cost / nullif(all_revenue, 0) AS marketing_intensity_pct
FROM inputs
