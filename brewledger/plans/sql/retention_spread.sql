-- The best and worst retaining channel at each age.
-- uses: retention_curve
SELECT age, count(*) AS curve_count, first(acquisition_channel ORDER BY retention DESC, acquisition_channel) AS best,
    first(acquisition_channel ORDER BY retention, acquisition_channel) AS worst,
    100 * (max(retention) - min(retention)) AS spread_pp
FROM retention_curve GROUP BY age
