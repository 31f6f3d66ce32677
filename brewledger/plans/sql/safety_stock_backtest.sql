-- Each month's demand, day by day, against the mean or the peak of the twelve months before it.
-- uses: demand_grid impute_demand demand_analysis
WITH days AS (
    SELECT flavor, demand_date, date_trunc('month', demand_date)::DATE AS month_start,
        sum(corrected_units + shipped_units) OVER (PARTITION BY flavor, month_start ORDER BY demand_date) AS drawn
    FROM demand_grid JOIN impute_demand USING (flavor, demand_date)
), stocks AS (
    SELECT now.flavor, now.month_start, policy, now.units AS demand_units,
        greatest(if(policy = 'mean', avg(past.units), max(past.units)), 0) AS stock_units
    FROM demand_analysis AS now
    JOIN demand_analysis AS past
        ON past.flavor = now.flavor AND date_diff('month', past.month_start, now.month_start) BETWEEN 1 AND 12,
        (VALUES ('mean'), ('peak')) AS policies(policy)
    WHERE now.month_start >= DATE '2024-09-01'
    GROUP BY now.flavor, now.month_start, policy, now.units
)
SELECT flavor, month_start, policy, demand_units, stock_units,
    (count(*) FILTER (drawn > stock_units + 0.000001))::INT AS short_days,
    min(demand_date) FILTER (drawn > stock_units + 0.000001) AS first_short_date,
    greatest(demand_units - stock_units, 0) AS unmet_units, greatest(stock_units - demand_units, 0) AS leftover_units,
    if(demand_units > 0, 100 * (1 - unmet_units / demand_units), NULL) AS service_pct
FROM stocks JOIN days USING (flavor, month_start) GROUP BY flavor, month_start, policy, demand_units, stock_units
