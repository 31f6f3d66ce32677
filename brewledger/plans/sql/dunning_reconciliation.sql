-- Per day, the dunning events without a matching payment.
-- uses: history_days clean_payments
WITH dunning AS (
    SELECT DISTINCT event_id, event_date::DATE AS day, EXISTS (
        FROM clean_payments AS paid
        WHERE paid.subscription_id = logged.subscription_id AND payment_date = event_date::DATE
            AND status = if(event_type = 'payment_failed', 'failed', 'retried_success')
    ) AS is_matched
    FROM subscription_events AS logged WHERE event_type IN ('payment_failed', 'payment_retried_ok')
), recorded AS (
    SELECT payment_date AS day, count(*) AS n FROM clean_payments GROUP BY ALL
)
SELECT day AS check_date, coalesce(n, 0) AS payment_count, count(event_id) AS dunning_events,
    count(*) FILTER (NOT is_matched) AS unmatched_events, dunning_events > 0 AND n IS NULL AS is_feed_gap
FROM history_days LEFT JOIN recorded USING (day) LEFT JOIN dunning USING (day) GROUP BY day, n
