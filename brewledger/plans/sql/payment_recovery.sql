-- What became of each month's failed charges.
-- uses: event_log
WITH decided AS (
    SELECT f.day, f.last_day - f.day >= 14 AS is_mature, arg_min(d.event_type, d.turn) AS decision,
        min(d.day) - f.day AS days
    FROM event_log f
    LEFT JOIN event_log d ON d.subscription_id = f.subscription_id AND d.turn > f.turn
        AND d.event_type IN ('payment_retried_ok', 'cancelled')
    WHERE f.event_type = 'payment_failed' GROUP BY f.turn, f.day, f.last_day
)
SELECT date_trunc('month', day)::DATE AS failure_month, count(*) AS failures,
    count(*) FILTER (decision = 'payment_retried_ok') AS recovered, count(*) FILTER (decision = 'cancelled') AS lost,
    count(*) FILTER (decision IS NULL) AS still_open,
    avg(days) FILTER (decision = 'payment_retried_ok') AS mean_recovery_days,
    count(*) FILTER (is_mature) AS mature_failures,
    count(*) FILTER (is_mature AND decision = 'payment_retried_ok' AND days <= 14) AS recovered_14d,
    100 * recovered_14d / nullif(mature_failures, 0) AS recovered_14d_pct
FROM decided GROUP BY failure_month
