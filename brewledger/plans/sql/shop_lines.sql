-- Consolidated lines of known orders and products.
-- uses: consolidate_lines clean_orders sku_lineage resolve_identity
WITH totals AS (
    SELECT order_id, sum(line_amount_eur::DECIMAL(24, 2))::DOUBLE AS order_total_eur,
        sum(quantity)::BIGINT AS order_units, count(*) AS order_line_count
    FROM consolidate_lines GROUP BY order_id
)
SELECT order_id, product_sku, order_date, order_month, channel, store_id, city AS store_city, customer_key,
    customer_id IS NOT NULL AS is_identified_customer, canonical_sku, version_number, product_type, flavor,
    product_type = 'capsule' AS is_capsule, quantity, unit_price_eur, line_amount_eur, was_consolidated,
    order_total_eur, order_units, order_line_count
FROM consolidate_lines JOIN totals USING (order_id) JOIN sku_lineage USING (product_sku)
JOIN clean_orders USING (order_id) LEFT JOIN resolve_identity USING (customer_id) LEFT JOIN stores USING (store_id)
WHERE table_name = 'shop_orders'
