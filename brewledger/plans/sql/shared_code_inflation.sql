-- The cost counted twice per influencer code and creator.
-- uses: attribution_facts censor_window
SELECT influencer_code, influencer_creator, count(*) AS touches,
    count(*) FILTER (creators_claiming > 1) AS shared_touches, sum(cost_eur) AS cost_eur,
    sum(weighted_cost_eur) AS weighted_cost_eur,
    sum(if(creators_claiming > 1, cost_eur - weighted_cost_eur, 0)) AS excess_eur,
    100 * excess_eur / (SELECT nullif(sum(cost_eur), 0) FROM censor_window WHERE channel = 'influencer_code')
        AS excess_pct,
    count(*) OVER (PARTITION BY influencer_code) AS code_creators
FROM attribution_facts SEMI JOIN censor_window USING (touchpoint_id) WHERE influencer_code IS NOT NULL
GROUP BY influencer_code, influencer_creator
