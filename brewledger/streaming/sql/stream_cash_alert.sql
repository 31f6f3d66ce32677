-- Each day's cash against contracted revenue.
-- uses: history_days clean_payments payment_gap
WITH cash AS (
    SELECT payment_date AS day, sum(amount) AS amount, count(*) AS n FROM clean_payments WHERE is_collected GROUP BY ALL
)
SELECT day AS cash_date, coalesce(amount, 0)::DOUBLE AS collected_eur, coalesce(n, 0) AS payments_collected,
    coalesce(contracted_mrr_eur, 0) / day(last_day(day)) AS expected_eur,
    collected_eur / nullif(expected_eur, 0) AS cash_ratio, coalesce(cash_ratio < 0.5, false) AS is_alert
FROM history_days LEFT JOIN cash USING (day)
LEFT JOIN (SELECT month_start, contracted_mrr_eur FROM payment_gap) ON month_start = date_trunc('month', day)
