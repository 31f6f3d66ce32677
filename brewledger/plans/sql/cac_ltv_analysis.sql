-- Acquisition cost against lifetime value per channel.
-- uses: attribution_analysis cohort_analysis
WITH crossed AS (
    SELECT coalesce(channel, acquisition_channel) AS channel, coalesce(cac_loaded_eur > 0, false) AS is_priced,
        conversions, cac_eur, cac_loaded_eur, subscription_count, arpu_eur, expected_months, ltv_projected_eur,
        ltv_mature_eur, if(is_priced, cac_loaded_eur, NULL) AS cac, ltv_projected_eur / cac AS ratio
    FROM (FROM attribution_analysis WHERE model = 'markov') FULL JOIN cohort_analysis ON channel = acquisition_channel
)
SELECT * EXCLUDE (cac), cac / nullif(arpu_eur, 0) AS payback_months, ltv_projected_eur - cac AS margin_eur,
    300 * cac / nullif(ltv_projected_eur, 0) AS breakeven_margin_pct,
    CASE WHEN ratio >= 30 THEN 'scale' WHEN ratio >= 15 THEN 'hold' WHEN ratio < 15 THEN 'review_cost' END AS verdict,
    is_priced AND row_number() OVER (ORDER BY cac NULLS LAST, channel) = 1 AS is_cheapest,
    ratio IS NOT NULL AND row_number() OVER (ORDER BY ratio DESC NULLS LAST, channel) = 1 AS is_best
FROM crossed
