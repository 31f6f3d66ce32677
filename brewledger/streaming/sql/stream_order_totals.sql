-- The totals of every order that has a line.
-- uses: consolidate_lines clean_orders
WITH scanned AS (
    SELECT order_id, count(*) AS raw_lines FROM shop_order_lines GROUP BY order_id
), totals AS (
    SELECT order_id, count(*) AS order_line_count, sum(quantity)::BIGINT AS order_units,
        sum(line_amount_eur::DECIMAL(24, 2))::DOUBLE AS order_total_eur
    FROM consolidate_lines GROUP BY order_id
), headers AS (
    SELECT order_id, order_date, channel FROM clean_orders WHERE table_name = 'shop_orders'
)
SELECT * FROM scanned JOIN totals USING (order_id) LEFT JOIN headers USING (order_id)
