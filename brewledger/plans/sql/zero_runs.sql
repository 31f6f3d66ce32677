-- Stretches of listed days without a shop line.
-- uses: demand_grid
WITH silent AS (
    SELECT *, demand_date - (row_number() OVER (PARTITION BY flavor ORDER BY demand_date))::INT AS island
    FROM demand_grid WHERE is_alive AND line_count = 0
), runs AS (
    SELECT flavor, min(demand_date) AS start_date, max(demand_date) AS end_date, count(*)::INT AS run_days
    FROM silent GROUP BY flavor, island HAVING count(*) >= 5
)
SELECT *, (
    SELECT avg(line_count) FROM demand_grid
    WHERE flavor = runs.flavor AND demand_date BETWEEN start_date - 30 AND start_date - 1
) AS prior_lines_per_day, row_number() OVER (ORDER BY run_days DESC, flavor, start_date) AS length_rank
FROM runs
