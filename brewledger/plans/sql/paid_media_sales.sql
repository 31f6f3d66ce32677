-- Spend per channel and month, with the shop orders whose buyer's last paid touch within 30 days it paid for.
-- uses: clean_touches resolve_identity shop_lines
WITH paid AS (
    SELECT *, date_trunc('month', touchpoint_at)::DATE AS month_start
    FROM clean_touches LEFT JOIN resolve_identity USING (customer_id) WHERE cost > 0
), baskets AS (
    SELECT order_id, customer_key, order_date, sum(line_amount_eur::DECIMAL(24, 2)) AS sold FROM shop_lines GROUP BY ALL
), credited AS (
    SELECT channel, month_start, sold, order_date - touchpoint_at::DATE AS lag_days
    FROM baskets JOIN paid USING (customer_key) WHERE lag_days BETWEEN 0 AND 30
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY touchpoint_at DESC, touchpoint_id DESC) = 1
), spend AS (
    SELECT channel, month_start, count(*) AS paid_touches, sum(cost::DECIMAL(24, 6))::DOUBLE AS spend_eur
    FROM paid GROUP BY ALL
), totals AS (
    SELECT spend.*, count(lag_days) AS orders, coalesce(sum(sold), 0)::DOUBLE AS revenue_eur,
        avg(lag_days) AS mean_lag_days
    FROM spend LEFT JOIN credited USING (channel, month_start) GROUP BY ALL
)
SELECT *, revenue_eur / nullif(spend_eur, 0) AS return_on_spend FROM totals
