-- Each subscription's state after all its events.
WITH ordered AS (
    SELECT *, row_number() OVER (ORDER BY event_date::DATE, event_id) AS turn
    FROM (SELECT DISTINCT * FROM subscription_events)
)
SELECT subscription_id, count(*) AS event_count, max(event_date)::DATE AS last_event_date,
    (min(event_date) FILTER (event_type = 'cancelled'))::DATE AS cancel_date,
    CASE WHEN cancel_date IS NOT NULL THEN 'cancelled'
        WHEN arg_max(event_type, turn) FILTER (event_type IN ('paused', 'resumed')) = 'paused' THEN 'paused'
        ELSE 'active' END AS current_status,
    arg_max_null(new_plan, turn) FILTER (event_type IN ('created', 'upgraded', 'downgraded')) AS current_plan,
    cancel_date IS NULL AND coalesce(
        arg_max(event_type, turn) FILTER (event_type IN ('payment_failed', 'payment_retried_ok')) = 'payment_failed',
        false
    ) AS in_dunning
FROM ordered GROUP BY subscription_id
