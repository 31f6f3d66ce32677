-- The shop segments as of a cutoff, and what their people did in the next 60 days.
-- uses: shop_lines subscription_dim
WITH history AS (
    SELECT customer_key, DATE '2026-07-02' - max(order_date) AS recency, count(DISTINCT order_id) AS orders
    FROM shop_lines WHERE customer_key IS NOT NULL AND order_date <= DATE '2026-07-02' GROUP BY customer_key
), scored AS (
    SELECT customer_key, 6 - ceil(5 * (rank() OVER r + count(*) OVER r) / (2 * count(*) OVER ())) AS r_score,
        ceil(5 * (rank() OVER f + count(*) OVER f) / (2 * count(*) OVER ())) AS f_score
    FROM history WINDOW r AS (ORDER BY recency), f AS (ORDER BY orders)
), later AS (
    SELECT customer_key, sum(line_amount_eur) AS eur FROM shop_lines
    WHERE order_date BETWEEN DATE '2026-07-03' AND DATE '2026-08-31' GROUP BY customer_key
), joined AS (
    SELECT customer_key, min(start_date) AS since FROM subscription_dim GROUP BY customer_key
)
SELECT CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'champions' WHEN r_score >= 3 AND f_score >= 3 THEN 'loyal'
        WHEN r_score >= 4 THEN 'new' WHEN r_score = 3 THEN 'need_attention' WHEN f_score >= 4 THEN 'at_risk'
        WHEN f_score = 3 THEN 'about_to_sleep' WHEN r_score = 1 THEN 'lost' ELSE 'hibernating' END AS segment,
    count(*) AS people, count(eur) AS repurchasers, 100 * repurchasers / people AS repurchase_pct,
    coalesce(sum(eur), 0) AS follow_up_eur, count(*) FILTER (since IS NULL OR since > DATE '2026-07-02') AS prospects,
    count(*) FILTER (since BETWEEN DATE '2026-07-03' AND DATE '2026-08-31') AS new_subscribers,
    100 * new_subscribers / nullif(prospects, 0) AS subscribe_pct
FROM scored LEFT JOIN later USING (customer_key) LEFT JOIN joined USING (customer_key) GROUP BY segment
