-- Stores whose first sale came more than 30 days into the history.
-- uses: shop_lines
SELECT store_id, min(order_date) AS first_sale_date, city, opening_date::DATE AS opening_date,
    (min(order_date) - opening_date::DATE)::INT AS days_to_first_sale
FROM shop_lines LEFT JOIN stores USING (store_id) WHERE store_id IS NOT NULL
GROUP BY store_id, city, stores.opening_date HAVING min(order_date) > DATE '2023-10-01'
