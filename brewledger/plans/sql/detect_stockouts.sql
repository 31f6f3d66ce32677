-- Each silent run tested against the traffic around it.
-- uses: demand_grid zero_runs
WITH days AS (
    SELECT *, sum(line_count) OVER day - line_count AS other_lines,
        sum(shop_units) OVER day - shop_units AS other_units, sum(shipped_units) OVER day - shipped_units AS other_sent
    FROM demand_grid WINDOW day AS (PARTITION BY demand_date)
), nearby AS (
    SELECT *, demand_date BETWEEN start_date AND end_date AS inside FROM zero_runs JOIN days USING (flavor)
    WHERE is_alive AND demand_date BETWEEN start_date - 45 AND end_date + 45
), tested AS (
    SELECT flavor, start_date, end_date, (count(*) FILTER (NOT inside))::INT AS reference_days,
        sum(line_count) * sum(other_lines) FILTER (inside) / greatest(sum(other_lines) FILTER (NOT inside), 1)
            AS expected_lines,
        sum(shop_units) FILTER (NOT inside) / greatest(sum(other_units) FILTER (NOT inside), 1) AS unit_share,
        unit_share * sum(other_units) FILTER (inside) AS expected_units,
        sum(shipped_units) FILTER (NOT inside) / greatest(sum(other_sent) FILTER (NOT inside), 1)
            * sum(other_sent) FILTER (inside) AS expected_sent,
        CASE WHEN expected_sent > 0 THEN sum(shipped_units) FILTER (inside) / expected_sent END AS shipped_ratio
    FROM nearby GROUP BY flavor, start_date, end_date HAVING reference_days >= 20
), judged AS (
    SELECT *, least(exp(-expected_lines) * count(*) OVER (), 1) AS p FROM tested
)
SELECT * EXCLUDE (expected_sent, p), if(p < 1e-300, 0, p) AS p_adjusted,
    p < 0.01 AND expected_lines >= 20 AS is_stockout
FROM judged
