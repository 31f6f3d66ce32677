-- Every curve cut at its last reliable age and extended to 36 months.
-- uses: retention_curves
WITH floors AS (
    SELECT comparison, side, age, min(retention) OVER (curve ORDER BY age) AS level,
        coalesce(max(age) FILTER (cohort_count >= 6) OVER curve, max(age) OVER curve) AS last_reliable_age
    FROM retention_curves WINDOW curve AS (PARTITION BY comparison, side) QUALIFY age <= last_reliable_age
), hazards AS (
    SELECT *, 1 - level / nullif(lag(level) OVER (PARTITION BY comparison, side ORDER BY age), 0) AS hazard FROM floors
), curves AS (
    SELECT comparison, side, last_reliable_age, list(level ORDER BY age) AS levels,
        least(greatest(list_avg((list(hazard ORDER BY age DESC) FILTER (hazard IS NOT NULL))[:6]), 0.001), 0.5)
            AS tail_hazard
    FROM hazards GROUP BY ALL
)
SELECT comparison, side, age,
    levels[least(age, last_reliable_age) + 1] * pow(1 - tail_hazard, greatest(age - last_reliable_age, 0)) AS retention,
    age > last_reliable_age AS is_extrapolated, last_reliable_age, tail_hazard
FROM (SELECT *, unnest(range(36))::INT AS age FROM curves)
