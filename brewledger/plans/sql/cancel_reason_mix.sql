-- Cancellations per reason.
SELECT cancel_reason, count(*) AS cancelled, count(*) FILTER (gifted) AS gifted_count,
    count(*) FILTER (NOT gifted) AS paid_count, 100 * gifted_count / cancelled AS gifted_pct
FROM subscriptions WHERE status = 'cancelled' AND cancel_reason IS NOT NULL GROUP BY cancel_reason
