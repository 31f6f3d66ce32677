-- Shop revenue at line and order grain.
-- uses: shop_lines
WITH per_order AS (
    SELECT count(*) AS n, sum(line_amount_eur::DECIMAL(24, 2)) AS by_line,
        max(order_total_eur::DECIMAL(24, 2)) AS stated, sum(order_total_eur::DECIMAL(24, 2)) AS repeated
    FROM shop_lines GROUP BY order_id
)
SELECT coalesce(sum(n), 0)::BIGINT AS line_count, count(*) AS order_count,
    coalesce(sum(by_line), 0)::DOUBLE AS line_sum_eur, coalesce(sum(stated), 0)::DOUBLE AS order_sum_eur,
    coalesce(sum(repeated), 0)::DOUBLE AS naive_sum_eur, naive_sum_eur / nullif(line_sum_eur, 0) AS inflation,
    count(*) FILTER (by_line <> stated) AS mismatched_orders
FROM per_order
