-- Shop and machine order headers with their day and sales channel.
SELECT * REPLACE (
    order_date::DATE AS order_date,
    CASE WHEN lower(trim(channel, ' ')) IN ('online', 'web', 'ecommerce') THEN 'online'
        WHEN lower(trim(channel, ' ')) IN ('store', 'boutique', 'retail') THEN 'store' ELSE 'unknown' END AS channel
), date_trunc('month', order_date)::DATE AS order_month
FROM (
    SELECT 'shop_orders' AS table_name, * FROM shop_orders
    UNION ALL BY NAME SELECT 'machine_orders' AS table_name, * FROM machine_orders
)
