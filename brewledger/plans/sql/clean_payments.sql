-- Each payment once, with its month and its amount in millionths of a euro.
SELECT DISTINCT payment_id, subscription_id, status, payment_date::DATE AS payment_date,
    date_trunc('month', payment_date)::DATE AS month_start, status IN ('success', 'retried_success') AS is_collected,
    amount::DECIMAL(24, 6) AS amount, (amount::DECIMAL(24, 6) * 1000000)::HUGEINT AS micros
FROM payments
