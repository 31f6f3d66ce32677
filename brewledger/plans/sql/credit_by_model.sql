-- Each channel's credit under the four models.
-- uses: attribution_analysis
SELECT channel, max(credit_pct) - min(credit_pct) AS credit_spread_pp,
    max(credit_pct) FILTER (model = 'first_touch') AS first_touch,
    max(credit_pct) FILTER (model = 'last_touch') AS last_touch, max(credit_pct) FILTER (model = 'linear') AS linear,
    max(credit_pct) FILTER (model = 'markov') AS markov, abs(first_touch - last_touch) AS first_last_gap_pp
FROM attribution_analysis GROUP BY channel
