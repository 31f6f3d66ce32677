-- Each flavour's demand index per calendar month.
-- uses: demand_analysis
WITH ratios AS (
    SELECT flavor, month(month_start)::INT AS month_of_year,
        if(count(*) OVER around >= 6, units / avg(units) OVER around, NULL) AS ratio
    FROM demand_analysis WHERE units > 0
    WINDOW around AS (
        PARTITION BY flavor ORDER BY 12 * year(month_start) + month(month_start)
        RANGE BETWEEN 6 PRECEDING AND 5 FOLLOWING
    )
    QUALIFY date_diff('month', month_start, max(month_start) OVER (PARTITION BY flavor)) < 24
), indexed AS (
    SELECT flavor, month_of_year, median(ratio) AS demand_index
    FROM (SELECT flavor, unnest(range(1, 13))::INT AS month_of_year FROM (SELECT DISTINCT flavor FROM ratios))
    LEFT JOIN ratios USING (flavor, month_of_year) GROUP BY ALL
), extremes AS (
    SELECT flavor, first(month_of_year ORDER BY demand_index DESC, month_of_year) AS peak_month,
        first(month_of_year ORDER BY demand_index, month_of_year) AS trough_month,
        max(demand_index) / min(demand_index) - 1 AS amplitude
    FROM indexed WHERE demand_index IS NOT NULL GROUP BY flavor
)
SELECT indexed.*, log2(demand_index) AS index_log2, peak_month, trough_month, amplitude
FROM indexed LEFT JOIN extremes USING (flavor)
