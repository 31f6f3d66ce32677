-- Rows, distinct keys and null cells of each raw table.
SELECT * FROM (
    SELECT 'customers', count(*), count(DISTINCT customer_id), 5 * count(*) - count(customer_id) - count(signup_date)
        - count(acquisition_channel) - count(home_store_id) - count(email_raw) FROM customers
    UNION ALL
    SELECT 'subscriptions', count(*), count(DISTINCT subscription_id), 10 * count(*) - count(subscription_id) -
        count(customer_id) - count(plan) - count(tier) - count(start_date) - count(status) - count(cancel_date) -
        count(cancel_reason) - count(had_welcome_discount) - count(gifted) FROM subscriptions
    UNION ALL
    SELECT 'subscription_events', count(*), count(DISTINCT event_id), 6 * count(*) - count(event_id) -
        count(subscription_id) - count(event_type) - count(event_date) - count(previous_plan) - count(new_plan) FROM
        subscription_events
    UNION ALL
    SELECT 'payments', count(*), count(DISTINCT payment_id), 5 * count(*) - count(payment_id) - count(subscription_id)
        - count(payment_date) - count(amount) - count(status) FROM payments
    UNION ALL
    SELECT 'shipments', count(*), count(DISTINCT shipment_id), 7 * count(*) - count(shipment_id) -
        count(subscription_id) - count(ship_date) - count(capsule_sku) - count(quantity) - count(cost) -
        count(on_time) FROM shipments
    UNION ALL
    SELECT 'shop_orders', count(*), count(DISTINCT order_id), 5 * count(*) - count(order_id) - count(customer_id) -
        count(order_date) - count(channel) - count(store_id) FROM shop_orders
    UNION ALL
    SELECT 'shop_order_lines', count(*), count(DISTINCT order_id), 4 * count(*) - count(order_id) - count(product_sku)
        - count(quantity) - count(unit_price) FROM shop_order_lines
    UNION ALL
    SELECT 'machine_orders', count(*), count(DISTINCT order_id), 8 * count(*) - count(order_id) - count(customer_id) -
        count(machine_model_id) - count(order_date) - count(channel) - count(store_id) - count(price_paid) -
        count(bundled_capsules_trial) FROM machine_orders
    UNION ALL
    SELECT 'marketing_touchpoints', count(*), count(DISTINCT touchpoint_id), 7 * count(*) - count(touchpoint_id) -
        count(customer_id) - count(channel) - count(campaign_id) - count(cost) - count(touchpoint_at) -
        count(resolved_to_conversion) FROM marketing_touchpoints
    UNION ALL
    SELECT 'products', count(*), count(DISTINCT product_sku), 7 * count(*) - count(product_sku) - count(product_type)
        - count(flavor) - count(launch_date) - count(discontinue_date) - count(replaced_by_sku) - count(unit_price)
        FROM products
    UNION ALL
    SELECT 'machines', count(*), count(DISTINCT machine_model_id), 5 * count(*) - count(machine_model_id) -
        count(name) - count(launch_date) - count(discontinue_date) - count(price) FROM machines
    UNION ALL
    SELECT 'stores', count(*), count(DISTINCT store_id), 3 * count(*) - count(store_id) - count(city) -
        count(opening_date) FROM stores
) AS profile (table_name, row_count, distinct_keys, null_cells)
