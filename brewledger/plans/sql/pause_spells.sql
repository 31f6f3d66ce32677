-- Every pause, with how and when it ended.
-- uses: event_log
WITH turns AS (
    SELECT e.*, s.cancel_date::DATE AS cancel_date,
        lag(event_type) OVER (PARTITION BY subscription_id ORDER BY turn) AS previous
    FROM event_log e JOIN subscriptions s USING (subscription_id)
    WHERE event_type IN ('paused', 'resumed') AND (s.cancel_date IS NULL OR day <= s.cancel_date::DATE)
), starts AS (
    SELECT *, (
        SELECT min(r.day) FROM turns r
        WHERE r.subscription_id = p.subscription_id AND r.turn > p.turn AND r.event_type = 'resumed'
    ) AS resumed_on
    FROM turns p WHERE event_type = 'paused' AND previous IS DISTINCT FROM 'paused'
)
SELECT subscription_id, (row_number() OVER (PARTITION BY subscription_id ORDER BY turn))::INT AS spell_number,
    day AS start_date, coalesce(resumed_on, cancel_date) AS end_date,
    CASE WHEN resumed_on IS NOT NULL THEN 'resumed' WHEN cancel_date IS NOT NULL THEN 'cancelled' ELSE 'open' END
        AS outcome,
    (coalesce(end_date, last_day) - day)::INT AS pause_days
FROM starts
