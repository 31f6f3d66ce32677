-- Sign-up records with their day and normalised channel.
SELECT customer_id, signup_date::DATE AS signup_date, home_store_id, lower(trim(email_raw, ' ')) AS email,
    coalesce(nullif(translate(lower(trim(acquisition_channel, ' ')), '- ', '__'), ''), 'direct_unknown')
        AS acquisition_channel
FROM customers
