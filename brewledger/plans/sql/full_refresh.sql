-- The cover figures.
-- uses: revenue_analysis monthly_state blended_economics opportunity_sizes
WITH base AS (
    SELECT is_active_net, date_diff('month', month_start, max(month_start) OVER ()) AS months_ago FROM monthly_state
), active AS (
    SELECT sum((is_active_net AND months_ago = 0)::INT) AS latest, sum((is_active_net AND months_ago = 12)::INT) AS past
    FROM base
)
SELECT kpi_id, printf('%.9e', kpi_value::DOUBLE)::DOUBLE AS kpi_value, unit FROM (
    SELECT 'revenue_total', sum(revenue_eur), 'eur' FROM revenue_analysis
    UNION ALL SELECT 'active_subscribers', latest, 'count' FROM active
    UNION ALL SELECT 'subscribers_yoy', 100 * (latest / nullif(past, 0) - 1), 'pct' FROM active
    UNION ALL SELECT 'cac_loaded', cac_loaded_eur, 'eur' FROM blended_economics
    UNION ALL SELECT 'ltv_projected', ltv_weighted_eur, 'eur' FROM blended_economics
    UNION ALL SELECT 'payback_slowest', slowest_payback_months, 'months' FROM blended_economics
    UNION ALL SELECT figure_id, figure_value, unit FROM opportunity_sizes WHERE figure_id = 'recoverable_value_year'
) AS figures (kpi_id, kpi_value, unit)
