-- People and mean spend on the grid of recency and frequency scores.
-- uses: rfm_scores
SELECT r_score, f_score, nullif(count(customer_key), 0) AS people, avg(spend_eur) AS mean_spend_eur
FROM (SELECT (range // 5 + 1)::INT AS r_score, (range % 5 + 1)::INT AS f_score FROM range(25))
LEFT JOIN rfm_scores USING (r_score, f_score) GROUP BY ALL
