-- Lifetime revenue by acquisition channel.
-- uses: customer_360
SELECT *, 100 * (max(mean_lifetime_eur) OVER () / nullif(min(mean_lifetime_eur) OVER (), 0) - 1) AS spread_pct
FROM (
    SELECT acquisition_channel, count(*) AS people, 100 * avg((subscription_count > 0)::INT) AS subscriber_pct,
        avg(lifetime_revenue_eur) AS mean_lifetime_eur, avg(recognized_eur) AS mean_recognized_eur,
        avg(shop_eur) AS mean_shop_eur, avg(machine_eur) AS mean_machine_eur
    FROM customer_360 GROUP BY acquisition_channel
)
