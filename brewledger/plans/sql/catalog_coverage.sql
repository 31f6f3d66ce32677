-- Each flavour's days on the list, split by source and dispersion.
-- uses: demand_grid
SELECT flavor, count(*) FILTER (is_alive) AS days_alive, count(*) FILTER (line_count > 0) AS days_with_sales,
    days_alive - days_with_sales AS days_at_zero, sum(shop_units)::BIGINT AS shop_units,
    sum(shipped_units)::BIGINT AS shipped_units, 100 * sum(shop_units) / nullif(sum(units), 0) AS shop_share_pct,
    var_samp(steady_units) / nullif(avg(steady_units), 0) AS dispersion
FROM (
    SELECT *, shop_units + shipped_units AS units, if(demand_date >= DATE '2024-09-01', units, NULL) AS steady_units
    FROM demand_grid
)
GROUP BY flavor
