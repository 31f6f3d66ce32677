-- The mean demand index of the flavours that are not seasonal.
-- uses: seasonal_index
WITH profile AS (
    SELECT month_of_year, avg(demand_index) AS demand_index
    FROM seasonal_index WHERE NOT starts_with(flavor, 'seasonal_') GROUP BY month_of_year
), known AS (
    SELECT * FROM profile WHERE demand_index IS NOT NULL
)
SELECT *, (SELECT first(month_of_year ORDER BY demand_index DESC, month_of_year) FROM known) AS peak_month,
    (SELECT first(month_of_year ORDER BY demand_index, month_of_year) FROM known) AS trough_month,
    (SELECT max(demand_index) / min(demand_index) - 1 FROM known) AS amplitude
FROM profile
