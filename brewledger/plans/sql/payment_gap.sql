-- Monthly subscription revenue, ranked by cash over contracted revenue.
-- uses: subscription_months
WITH totals AS (
    SELECT month_start, sum(contracted_mrr_eur::DECIMAL(24, 2))::DOUBLE AS contracted_mrr_eur,
        sum(collected_eur::DECIMAL(24, 2))::DOUBLE AS collected_eur, sum(recognized_eur) AS recognized_eur,
        sum(payments_collected)::BIGINT AS payments_collected, count(*) FILTER (is_active_net) AS active_net
    FROM subscription_months GROUP BY month_start
), ratios AS (
    SELECT *, collected_eur / nullif(active_net, 0) AS collected_per_active,
        contracted_mrr_eur / nullif(active_net, 0) AS mrr_per_active,
        payments_collected / nullif(active_net, 0) AS payments_per_active,
        round(100 * collected_eur) / nullif(round(100 * contracted_mrr_eur), 0) AS cash_ratio
    FROM totals
)
SELECT *, median(cash_ratio) OVER () AS median_ratio, 100 * (1 - cash_ratio / nullif(median_ratio, 0)) AS drop_pct,
    if(cash_ratio IS NULL, NULL, row_number() OVER (ORDER BY cash_ratio NULLS LAST, month_start))::INT AS low_rank,
    coalesce(low_rank = 1, false) AS is_payment_gap_month
FROM ratios
