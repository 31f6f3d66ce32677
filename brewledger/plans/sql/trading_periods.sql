-- Shop sales per channel in periods that are counted from the first day of the history, rolled up from every day.
-- uses: history_days shop_lines
WITH daily AS (
    SELECT channel, order_date AS day, count(DISTINCT order_id) AS orders, sum(quantity) AS units,
        sum(line_amount_eur::DECIMAL(24, 2)) AS revenue
    FROM shop_lines WHERE order_date IN (FROM history_days) GROUP BY ALL
), counted AS (
    SELECT day, min(day) OVER () AS opening, (day - opening)::INT AS days, date_sub('month', opening, day) AS months
    FROM history_days
), framed AS (
    SELECT day, unnest(['fortnight', 'four_weeks', 'fiscal_quarter', 'fiscal_year']) AS frequency,
        opening + unnest([
            to_days(days - days % 14), to_days(days - days % 28),
            to_months(months - months % 3), to_months(months - months % 12)
        ]) AS bucket_at
    FROM counted
), cells AS (
    SELECT *, unnest((SELECT list(DISTINCT channel) FROM daily)) AS channel FROM framed
)
SELECT cells.channel, frequency, bucket_at, coalesce(sum(orders), 0)::BIGINT AS orders,
    coalesce(sum(units), 0)::BIGINT AS units, coalesce(sum(revenue), 0)::DOUBLE AS revenue_eur
FROM cells LEFT JOIN daily ON daily.day = cells.day AND daily.channel IS NOT DISTINCT FROM cells.channel
GROUP BY ALL
