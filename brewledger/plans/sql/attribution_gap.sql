-- Spend without a person per channel.
-- uses: channel_costs attribution_analysis
SELECT channel_costs.*, cac_eur, cac_loaded_eur, 100 * (cac_loaded_eur / nullif(cac_eur, 0) - 1) AS cac_uplift_pct
FROM channel_costs LEFT JOIN (FROM attribution_analysis WHERE model = 'markov') USING (channel)
