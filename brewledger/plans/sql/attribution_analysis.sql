-- Credit and acquisition cost per channel and model.
-- uses: heuristic_credit markov_credit channel_costs journey_paths
WITH credits AS (
    SELECT *, credit_pct / 100 * (SELECT count(*) FROM journey_paths WHERE is_converter) AS conversions
    FROM (
        SELECT channel, model, credit_pct FROM heuristic_credit
        UNION ALL SELECT channel, 'markov', credit_pct FROM markov_credit
    )
)
SELECT credits.*, attributable_cost_eur, orphan_cost_eur, is_paid,
    if(is_paid, attributable_cost_eur / nullif(conversions, 0), NULL) AS cac_eur,
    if(is_paid, total_cost_eur / nullif(conversions, 0), NULL) AS cac_loaded_eur,
    max(credit_pct) OVER (PARTITION BY channel) - min(credit_pct) OVER (PARTITION BY channel) AS credit_spread_pp
FROM credits JOIN channel_costs USING (channel)
