-- Monthly revenue in the four channels.
-- uses: history_days payment_gap shop_lines
WITH income (month_start, revenue_channel, amount) AS (
    SELECT month_start, 'subscription', recognized_eur FROM payment_gap
    UNION ALL SELECT order_month, channel, line_amount_eur FROM shop_lines
    UNION ALL SELECT date_trunc('month', order_date)::DATE, 'machine', price_paid FROM machine_orders
), cells AS (
    SELECT day AS month_start, unnest(['subscription', 'online', 'store', 'machine']) AS revenue_channel
    FROM history_days WHERE day(day) = 1
), totals AS (
    SELECT month_start, revenue_channel, coalesce(sum(amount::DECIMAL(24, 6)), 0) AS amount
    FROM cells LEFT JOIN income USING (month_start, revenue_channel) GROUP BY ALL
)
SELECT month_start, revenue_channel, amount::DOUBLE AS revenue_eur,
    (sum(amount) OVER (PARTITION BY month_start))::DOUBLE AS month_total_eur,
    100 * revenue_eur / nullif(month_total_eur, 0) AS share_pct, is_payment_gap_month IS TRUE AS is_payment_gap_month
FROM totals LEFT JOIN payment_gap USING (month_start)
