-- The six daily series with their seven-day mean.
-- uses: history_days shop_lines impute_demand demand_grid
WITH facts (series_name, series_date, amount) AS (
    SELECT 'signups', start_date::DATE, 1::DOUBLE FROM subscriptions
    UNION ALL SELECT unnest([channel || '_eur', 'shop_eur']), order_date, line_amount_eur FROM shop_lines
    UNION ALL SELECT 'shop_units', demand_date, corrected_units FROM impute_demand
    UNION ALL SELECT 'shipped_units', demand_date, shipped_units FROM demand_grid
), cells AS (
    SELECT unnest(['signups', 'online_eur', 'store_eur', 'shop_eur', 'shop_units', 'shipped_units']) AS series_name,
        day AS series_date
    FROM history_days
), totals AS (
    SELECT series_name, series_date, coalesce(sum(amount), 0) AS observed
    FROM cells LEFT JOIN facts USING (series_name, series_date) GROUP BY ALL
)
SELECT *, if(count(*) OVER week = 7, avg(observed) OVER week, NULL) AS moving_avg
FROM totals WINDOW week AS (PARTITION BY series_name ORDER BY series_date ROWS 6 PRECEDING)
