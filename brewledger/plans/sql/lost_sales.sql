-- The price of each stockout.
-- uses: demand_grid detect_stockouts
WITH prices AS (
    SELECT flavor, sum(shop_eur) / nullif(sum(shop_units), 0) AS avg_price_eur FROM demand_grid GROUP BY flavor
)
SELECT flavor || '_' || start_date AS stockout_id, flavor, start_date, end_date,
    (end_date - start_date + 1)::INT AS run_days, expected_units AS lost_units, avg_price_eur,
    expected_units * avg_price_eur AS lost_eur,
    100 * lost_eur / (SELECT nullif(sum(shop_eur), 0) FROM demand_grid) AS revenue_share_pct, shipped_ratio
FROM detect_stockouts JOIN prices USING (flavor) WHERE is_stockout
