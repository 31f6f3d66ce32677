-- Censored touches and weighted cost per channel.
-- uses: censor_window
SELECT channel, count(*) AS touches, count(*) - count(customer_key) AS orphan_touches,
    100 * orphan_touches / touches AS orphan_pct,
    sum(if(touch_role = 'orphan', 0, weighted_cost_eur)) AS attributable_cost_eur,
    sum(if(touch_role = 'orphan', weighted_cost_eur, 0)) AS orphan_cost_eur,
    sum(weighted_cost_eur::DECIMAL(24, 4))::DOUBLE AS total_cost_eur, total_cost_eur > 0 AS is_paid
FROM censor_window GROUP BY channel
