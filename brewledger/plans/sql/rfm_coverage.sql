-- Shop business with and without a customer.
-- uses: shop_lines
SELECT *, 100 * order_count / sum(order_count) OVER () AS order_pct,
    100 * revenue_eur / nullif(sum(revenue_eur) OVER (), 0) AS revenue_pct
FROM (
    SELECT channel, is_identified_customer, count(DISTINCT order_id) AS order_count, sum(line_amount_eur) AS revenue_eur
    FROM shop_lines GROUP BY ALL
)
