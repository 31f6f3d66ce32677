-- Every flavour and day, listed or not.
-- uses: sku_lineage
SELECT flavor, demand_date,
    bool_or(launch_date <= demand_date AND (discontinue_date IS NULL OR discontinue_date >= demand_date)) AS is_alive
FROM (
    SELECT *, unnest(generate_series(DATE '2023-09-01', DATE '2026-08-31', INTERVAL 1 DAY))::DATE AS demand_date
    FROM sku_lineage WHERE product_type = 'capsule' AND flavor IS NOT NULL
)
GROUP BY ALL
