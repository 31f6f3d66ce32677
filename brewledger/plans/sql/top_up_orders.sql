-- Shop orders per day of the delivery cycle, from a row for every day that anyone spent between two deliveries.
-- uses: shipment_facts shop_lines
WITH deliveries AS (
    SELECT DISTINCT customer_key, ship_date FROM shipment_facts WHERE customer_key IS NOT NULL
), cycles AS (
    SELECT *, lead(ship_date) OVER (PARTITION BY customer_key ORDER BY ship_date) - ship_date AS cycle_days
    FROM deliveries QUALIFY cycle_days <= 35
), lived AS (
    SELECT *, ship_date + days_since_delivery AS order_date
    FROM (SELECT customer_key, ship_date, unnest(range(cycle_days))::INT AS days_since_delivery FROM cycles)
), bought AS (
    SELECT customer_key, order_date, count(DISTINCT order_id) AS orders, sum(quantity) AS units,
        sum(line_amount_eur::DECIMAL(24, 2)) AS revenue
    FROM shop_lines GROUP BY ALL
), totals AS (
    SELECT days_since_delivery, count(*) AS subscriber_days, coalesce(sum(orders), 0)::BIGINT AS orders,
        coalesce(sum(units), 0)::BIGINT AS units, coalesce(sum(revenue), 0)::DOUBLE AS revenue_eur
    FROM lived LEFT JOIN bought USING (customer_key, order_date) GROUP BY ALL
)
SELECT *, orders / subscriber_days / nullif(sum(orders) OVER () / sum(subscriber_days) OVER (), 0) AS order_index
FROM totals
