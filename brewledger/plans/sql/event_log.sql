-- Each life cycle event once, numbered in the order of day and id.
SELECT subscription_id, event_type, event_date::DATE AS day, max(event_date::DATE) OVER () AS last_day,
    row_number() OVER (ORDER BY event_date::DATE, event_id) AS turn
FROM (SELECT DISTINCT * FROM subscription_events)
