-- What became of every payment, order line and machine order, counted in twelfths of a euro.
-- uses: clean_payments clean_orders monthly_state infer_price_list sku_lineage
WITH horizon AS (
    SELECT date_trunc('month', max(day)) AS last_month FROM (
        SELECT start_date AS day FROM subscriptions UNION ALL SELECT cancel_date FROM subscriptions
        UNION ALL SELECT event_date FROM subscription_events UNION ALL SELECT payment_date FROM payments
        UNION ALL SELECT ship_date FROM shipments
    )
), slices AS (
    SELECT customer_id, start_date, cancel_date, amount * (12 // coalesce(plan_months, 1)) AS twelfths,
        month_start + to_months(unnest(range(coalesce(plan_months, 1)))::INT) AS earned_in
    FROM clean_payments
    LEFT JOIN monthly_state USING (subscription_id, month_start) LEFT JOIN subscriptions USING (subscription_id)
    LEFT JOIN infer_price_list USING (tier, plan_at_month)
    WHERE is_collected
), items AS (
    SELECT 'payments' AS table_name, twelfths, earned_in, customer_id,
        CASE WHEN start_date IS NULL THEN 'unknown_subscription'
            WHEN earned_in < date_trunc('month', start_date) OR earned_in > cancel_date THEN 'outside_life'
            WHEN earned_in > (SELECT last_month FROM horizon) THEN 'deferred' END AS reason
    FROM slices
    UNION ALL SELECT 'payments', amount * 12, NULL, NULL, 'not_collected' FROM clean_payments WHERE NOT is_collected
    UNION ALL (
        SELECT 'payments', amount::DECIMAL(24, 6) * 12, NULL, NULL, 'duplicate' FROM payments
        QUALIFY row_number() OVER (PARTITION BY payment_id) > 1
    )
    UNION ALL SELECT 'shop_order_lines', unit_price::DECIMAL(18, 6) * quantity * 12, order_month, customer_id,
        CASE WHEN order_month IS NULL THEN 'unknown_order' WHEN canonical_sku IS NULL THEN 'unknown_product'
            WHEN channel = 'unknown' THEN 'unknown_channel' END
    FROM shop_order_lines LEFT JOIN (FROM clean_orders WHERE table_name = 'shop_orders') USING (order_id)
    LEFT JOIN sku_lineage USING (product_sku)
    UNION ALL SELECT table_name, price_paid::DECIMAL(24, 6) * 12, order_month, customer_id, NULL
    FROM clean_orders WHERE table_name = 'machine_orders'
)
SELECT table_name,
    CASE WHEN reason IS NOT NULL THEN reason
        WHEN earned_in NOT BETWEEN DATE '2023-09-01' AND DATE '2026-08-01' THEN 'outside_history'
        WHEN signup_date IS NULL THEN 'anonymous' ELSE 'identified' END AS outcome,
    count(*) AS item_count, sum(twelfths)::DOUBLE / 12 AS amount_eur
FROM items LEFT JOIN customers USING (customer_id) GROUP BY ALL
