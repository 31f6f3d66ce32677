-- Touches and spend per channel on six gap-free calendars, rolled up from every hour of the history.
-- uses: clean_touches
WITH hourly AS (
    SELECT channel, date_trunc('hour', touchpoint_at) AS instant, count(*) AS n, sum(cost::DECIMAL(24, 6)) AS cost
    FROM clean_touches WHERE touchpoint_at::DATE BETWEEN DATE '2023-09-01' AND DATE '2026-08-31' GROUP BY ALL
), hours AS (
    SELECT channel,
        unnest(generate_series(TIMESTAMP '2023-09-01', TIMESTAMP '2026-08-31 23:00:00', INTERVAL 1 HOUR)) AS instant
    FROM (SELECT DISTINCT channel FROM hourly)
), framed AS (
    SELECT *, unnest(['hour', 'day', 'week', 'month', 'quarter', 'year']) AS frequency
    FROM hours LEFT JOIN hourly USING (channel, instant)
)
SELECT channel, frequency, date_trunc(frequency, instant) + to_days(if(frequency = 'week', 6, 0)) AS bucket_at,
    coalesce(sum(n), 0)::BIGINT AS touches, coalesce(sum(cost), 0)::DOUBLE AS cost_eur,
    sum(cost)::DOUBLE / sum(n) AS mean_cost_eur
FROM framed GROUP BY ALL
