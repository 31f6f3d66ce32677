-- Records that break a rule of order in time, and orders without lines.
WITH product_uses AS (
    SELECT 'shop_order_lines' AS table_name, order_id || '::' || product_sku AS id, product_sku, order_date::DATE AS day
    FROM shop_order_lines JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'shipments', shipment_id, capsule_sku, ship_date::DATE FROM shipments
), subscription_facts AS (
    SELECT 'subscription_events' AS table_name, event_id AS id, subscription_id, event_date::DATE AS day
    FROM subscription_events
    UNION ALL SELECT 'payments', payment_id, subscription_id, payment_date::DATE FROM payments
    UNION ALL SELECT 'shipments', shipment_id, subscription_id, ship_date::DATE FROM shipments
), store_sales AS (
    SELECT 'shop_orders' AS table_name, order_id AS id, store_id, order_date::DATE AS day FROM shop_orders
    UNION ALL SELECT 'machine_orders', order_id, store_id, order_date::DATE FROM machine_orders
), judged (rule_name, table_name, record_id, days_off) AS (
    SELECT 'after_cancellation', table_name, id, day - cancel_date::DATE
    FROM subscription_facts JOIN subscriptions USING (subscription_id)
    UNION ALL
    SELECT 'outside_catalog_life', table_name, id, greatest(launch_date::DATE - day, day - discontinue_date::DATE)
    FROM product_uses JOIN products USING (product_sku)
    UNION ALL
    SELECT 'before_store_opening', table_name, id, opening_date::DATE - day
    FROM store_sales JOIN stores USING (store_id)
    UNION ALL
    SELECT 'touch_after_signup', 'marketing_touchpoints', touchpoint_id, touchpoint_at::DATE - signup_date::DATE
    FROM marketing_touchpoints JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'subscription_before_signup', 'subscriptions', subscription_id, signup_date::DATE - start_date::DATE
    FROM subscriptions JOIN customers USING (customer_id)
)
SELECT DISTINCT * REPLACE (days_off::INT AS days_off) FROM judged WHERE days_off > 0
UNION ALL
SELECT 'empty_order', 'shop_orders', order_id, NULL FROM shop_orders ANTI JOIN shop_order_lines USING (order_id)
