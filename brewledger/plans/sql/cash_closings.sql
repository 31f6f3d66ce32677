-- Charges and cash on each of the finance calendars, rolled up from every day; null where there is no record at all.
-- uses: history_days clean_payments
WITH daily AS (
    SELECT payment_date AS day, count(*) AS charges, sum(if(is_collected, 1, 0)) AS collected_charges,
        sum(if(is_collected, amount, 0)) AS collected
    FROM clean_payments WHERE payment_date IN (FROM history_days) GROUP BY ALL
), month_ends AS (
    SELECT day, last_day(day) AS own_end, last_day(own_end + 1) AS next_end,
        own_end - greatest(isodow(own_end) - 5, 0)::INT AS own_close,
        next_end - greatest(isodow(next_end) - 5, 0)::INT AS next_close
    FROM history_days WHERE EXISTS (FROM daily)
), framed AS (
    SELECT day, unnest(['banking_day', 'week', 'half_month', 'banking_month', 'fiscal_quarter']) AS frequency,
        unnest([
            day + if(isodow(day) > 5, 8 - isodow(day), 0)::INT,
            day + ((12 - isodow(day)) % 7)::INT,
            if(dayofmonth(day) <= 15, make_date(year(day), month(day), 15), own_end),
            if(day <= own_close, own_close, next_close),
            last_day(day + to_months(((14 - month(day)) % 3)::INT))
        ]) AS closing_date
    FROM month_ends
)
SELECT frequency, closing_date, sum(charges)::BIGINT AS charges, sum(collected_charges)::BIGINT AS collected_charges,
    sum(collected)::DOUBLE AS collected_eur, closing_date > (SELECT max(day) FROM history_days) AS is_open
FROM framed LEFT JOIN daily USING (day) GROUP BY frequency, closing_date
