-- The last 14 ages of the overall curve.
-- uses: retention_curves
WITH curve AS (
    SELECT * FROM retention_curves WHERE comparison = 'pauses' AND side = 'b'
)
SELECT age, cohort_count, retention, 100 * (retention - lag(retention) OVER (ORDER BY age)) AS change_pp,
    (SELECT coalesce(list_avg(list(hazard ORDER BY age DESC)[:6]), 0) FROM curve WHERE hazard IS NOT NULL)
        AS tail_hazard
FROM curve QUALIFY age > max(age) OVER () - 14
