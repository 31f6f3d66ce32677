-- Four pairs of curves side by side.
-- uses: retention_curves
SELECT comparison, age, max(retention) FILTER (side = 'a') AS retention_a,
    max(retention) FILTER (side = 'b') AS retention_b, max(hazard) FILTER (side = 'a') AS hazard_a,
    max(hazard) FILTER (side = 'b') AS hazard_b, 100 * (retention_a - retention_b) AS gap_pp
FROM retention_curves WHERE comparison <> 'channel' GROUP BY comparison, age
