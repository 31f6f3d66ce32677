-- The distribution of recency, frequency and spend.
-- uses: rfm_scores
SELECT measure, count(*) AS people, avg(amount) AS mean, stddev_samp(amount) AS sd, min(amount) AS lowest,
    quantile_cont(amount, 0.25) AS p25, quantile_cont(amount, 0.5) AS median, quantile_cont(amount, 0.75) AS p75,
    max(amount) AS highest
FROM (
    SELECT unnest(['recency_days', 'order_count', 'spend_eur']) AS measure,
        unnest([recency_days, order_count, spend_eur]) AS amount
    FROM rfm_scores
)
GROUP BY measure
