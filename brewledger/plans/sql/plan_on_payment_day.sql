-- Each payment with the plan set by the last plan event up to its day.
-- uses: clean_payments
SELECT payment_id, paid.subscription_id, payment_date, amount::DOUBLE AS amount_eur, status, new_plan AS plan,
    event_date::DATE AS plan_since
FROM clean_payments AS paid LEFT JOIN subscription_events AS logged
    ON logged.subscription_id = paid.subscription_id AND event_date::DATE <= payment_date
    AND event_type IN ('created', 'upgraded', 'downgraded')
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY event_date::DATE DESC, event_id DESC) = 1
