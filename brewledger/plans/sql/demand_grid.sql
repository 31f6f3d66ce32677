-- Shop and subscription demand per flavour and day.
-- uses: flavor_days shop_lines shipment_facts
WITH sold AS (
    SELECT flavor, order_date AS demand_date, sum(quantity) AS units, sum(line_amount_eur) AS worth, count(*) AS n
    FROM shop_lines WHERE is_capsule GROUP BY ALL
), sent AS (
    SELECT flavor, ship_date AS demand_date, sum(quantity) AS units, sum(shipped_eur) AS worth
    FROM shipment_facts GROUP BY ALL
)
SELECT flavor, demand_date, is_alive, coalesce(sold.units, 0)::BIGINT AS shop_units,
    coalesce(sold.worth, 0) AS shop_eur, coalesce(n, 0) AS line_count,
    coalesce(sent.units, 0)::BIGINT AS shipped_units, coalesce(sent.worth, 0) AS shipped_eur
FROM flavor_days LEFT JOIN sold USING (flavor, demand_date) LEFT JOIN sent USING (flavor, demand_date)
