-- Silent runs tested within each store.
-- uses: flavor_days shop_lines
WITH store_days AS (
    SELECT store_id, opening_date::DATE AS opened,
        unnest(generate_series(DATE '2023-09-01', DATE '2026-08-31', INTERVAL 1 DAY))::DATE AS demand_date
    FROM stores
), sold AS (
    SELECT store_id, flavor, order_date AS demand_date, count(*) AS n, sum(quantity)::BIGINT AS q
    FROM shop_lines WHERE is_capsule GROUP BY ALL
), days AS (
    SELECT store_id, flavor, demand_date, is_alive AND demand_date >= opened AS is_open, coalesce(n, 0) AS lines,
        coalesce(q, 0) AS units, sum(coalesce(n, 0)) OVER day - lines AS other_lines,
        sum(coalesce(q, 0)) OVER day - units AS other_units
    FROM store_days JOIN flavor_days USING (demand_date) LEFT JOIN sold USING (store_id, flavor, demand_date)
    WINDOW day AS (PARTITION BY store_id, demand_date)
), silent AS (
    SELECT *, demand_date - (row_number() OVER (PARTITION BY store_id, flavor ORDER BY demand_date))::INT AS island
    FROM days WHERE is_open AND lines = 0
), runs AS (
    SELECT store_id, flavor, min(demand_date) AS start_date, max(demand_date) AS end_date
    FROM silent GROUP BY store_id, flavor, island HAVING count(*) >= 5
), nearby AS (
    SELECT *, demand_date BETWEEN start_date AND end_date AS inside
    FROM (SELECT *, start_date + unnest(range(-45, end_date - start_date + 46))::INT AS demand_date FROM runs)
    JOIN days USING (store_id, flavor, demand_date) WHERE is_open
), tested AS (
    SELECT store_id, flavor, start_date, end_date, (count(*) FILTER (NOT inside))::INT AS reference_days,
        sum(lines) * sum(other_lines) FILTER (inside) / greatest(sum(other_lines) FILTER (NOT inside), 1)
            AS expected_lines,
        sum(units) * sum(other_units) FILTER (inside) / greatest(sum(other_units) FILTER (NOT inside), 1)
            AS expected_units
    FROM nearby GROUP BY store_id, flavor, start_date, end_date HAVING reference_days >= 20
), judged AS (
    SELECT *, least(exp(-expected_lines) * count(*) OVER (PARTITION BY store_id), 1) AS p FROM tested
)
SELECT * EXCLUDE (p), if(p < 1e-300, 0, p) AS p_adjusted, p < 0.01 AND expected_lines >= 20 AS is_stockout FROM judged
