-- Months whose demand the stockout correction raises noticeably.
-- uses: demand_analysis
SELECT month_start, sum(units_observed)::BIGINT AS units_observed, sum(units) AS units,
    100 * sum(units_lost) / nullif(sum(units_observed), 0) AS correction_pct
FROM demand_analysis GROUP BY month_start HAVING correction_pct > 0.05
