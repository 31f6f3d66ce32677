-- Scores and segment of every shop customer.
-- uses: shop_lines
WITH people AS (
    SELECT customer_key, (DATE '2026-08-31' - max(order_date))::INT AS recency_days, count(*) AS order_count,
        sum(order_total_eur::DECIMAL(24, 2))::DOUBLE AS spend_eur
    FROM (SELECT DISTINCT customer_key, order_id, order_date, order_total_eur FROM shop_lines)
    WHERE customer_key IS NOT NULL GROUP BY customer_key
), scored AS (
    SELECT *, 6 - ceil(5 * (rank() OVER r + count(*) OVER r) / (2 * count(*) OVER ()))::INT AS r_score,
        ceil(5 * (rank() OVER f + count(*) OVER f) / (2 * count(*) OVER ()))::INT AS f_score,
        ceil(5 * (rank() OVER m + count(*) OVER m) / (2 * count(*) OVER ()))::INT AS m_score
    FROM people WINDOW r AS (ORDER BY recency_days), f AS (ORDER BY order_count), m AS (ORDER BY spend_eur)
)
SELECT *, concat(r_score, f_score, m_score) AS rfm_code,
    CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'champions' WHEN r_score >= 3 AND f_score >= 3 THEN 'loyal'
        WHEN r_score >= 4 THEN 'new' WHEN r_score = 3 THEN 'need_attention' WHEN f_score >= 4 THEN 'at_risk'
        WHEN f_score = 3 THEN 'about_to_sleep' WHEN r_score = 1 THEN 'lost' ELSE 'hibernating' END AS segment
FROM scored
