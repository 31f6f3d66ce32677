-- Observed retention per acquisition channel.
-- uses: retention_curves
WITH tails AS (
    SELECT side, list_avg(list(hazard ORDER BY age DESC)[:6]) AS tail FROM retention_curves
    WHERE comparison = 'channel' AND hazard IS NOT NULL GROUP BY side
)
SELECT side AS acquisition_channel, age, cohort_count, starters, retained, retention, hazard,
    coalesce(hazard < 0, false) AS is_rising, coalesce(tail, 0) AS tail_hazard
FROM retention_curves LEFT JOIN tails USING (side) WHERE comparison = 'channel'
