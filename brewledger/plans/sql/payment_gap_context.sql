-- The gap month beside its neighbours and beside February.
-- uses: payment_gap
SELECT max(month_start) FILTER (away = 0) AS gap_month, max(drop_pct) FILTER (away = 0) AS drop_pct,
    max(collected_per_active) FILTER (away = 0) AS collected_per_active,
    avg(collected_per_active) FILTER (away IN (1, 2)) AS neighbors_collected_per_active,
    avg(mrr_per_active) FILTER (away <= 2) AS nearby_mrr_per_active,
    avg(payments_per_active) FILTER (month(month_start) = 2) AS february_payments_per_active,
    avg(payments_per_active) FILTER (month(month_start) <> 2) AS other_payments_per_active
FROM (
    SELECT *, abs(date_diff('month', month_start, (SELECT month_start FROM payment_gap WHERE low_rank = 1))) AS away
    FROM payment_gap
)
