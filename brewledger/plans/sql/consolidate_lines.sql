-- One line per order and SKU.
WITH totals AS (
    SELECT order_id, product_sku, sum(quantity)::BIGINT AS units, count(*) AS raw_lines,
        sum(quantity * unit_price::DECIMAL(24, 6)) AS amount
    FROM shop_order_lines GROUP BY ALL
)
SELECT order_id, product_sku, order_id || '::' || product_sku AS order_line_id, units AS quantity,
    round(amount, 2)::DOUBLE AS line_amount_eur,
    sign(amount) * sign(units) * ((abs(amount * 1000000)::HUGEINT + 50 * abs(units)) // nullif(100 * abs(units), 0))
        / 10000 AS unit_price_eur,
    raw_lines > 1 AS was_consolidated
FROM totals
