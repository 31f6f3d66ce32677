-- Each segment's size, spend and overlap with subscribers and machine buyers.
-- uses: rfm_scores customer_360
SELECT segment, count(*) AS people, median(rfm_scores.recency_days)::DOUBLE AS median_recency_days,
    avg(order_count) AS mean_orders, avg(spend_eur) AS mean_spend_eur, sum(spend_eur) AS total_spend_eur,
    100 * count(*) / sum(count(*)) OVER () AS people_pct,
    100 * sum(spend_eur) / nullif(sum(sum(spend_eur)) OVER (), 0) AS spend_pct,
    100 * avg((subscription_count > 0)::INT) AS subscriber_pct,
    100 * avg(has_active_subscription::INT) AS active_subscriber_pct,
    100 * avg((machine_order_count > 0)::INT) AS machine_buyer_pct, avg(lifetime_revenue_eur) AS mean_lifetime_eur
FROM rfm_scores JOIN customer_360 USING (customer_key) GROUP BY segment
