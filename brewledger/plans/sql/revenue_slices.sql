-- Per subscription and month, the slices of payments earned in it, in twelfths of a millionth of a euro.
-- uses: clean_payments monthly_state infer_price_list
WITH slices AS (
    SELECT subscription_id, month_start, micros * (12 // coalesce(plan_months, 1)) AS twelfths,
        unnest(range(coalesce(plan_months, 1))) AS months_later
    FROM clean_payments
    LEFT JOIN monthly_state USING (subscription_id, month_start) LEFT JOIN subscriptions USING (subscription_id)
    LEFT JOIN infer_price_list USING (tier, plan_at_month)
    WHERE is_collected
)
SELECT subscription_id, (month_start + to_months(months_later::INT))::DATE AS revenue_month, count(*) AS slices,
    sum(twelfths) AS twelfths
FROM slices GROUP BY ALL
