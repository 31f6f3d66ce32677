-- Silent runs during which the flavour was still shipped.
-- uses: zero_runs demand_grid
SELECT flavor, start_date, end_date,
    greatest(start_date + 4, min(demand_date) FILTER (shipped_units > 0)) AS alert_date,
    sum(shipped_units)::BIGINT AS shipped_units
FROM zero_runs JOIN demand_grid USING (flavor) WHERE demand_date BETWEEN start_date AND end_date
GROUP BY flavor, start_date, end_date HAVING max(demand_grid.shipped_units) > 0
