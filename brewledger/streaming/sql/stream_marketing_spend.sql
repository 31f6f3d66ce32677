-- Spend per day and channel.
-- uses: attribution_facts
SELECT touchpoint_date, channel, count(*) AS touches, count(*) - count(customer_key) AS orphan_touches,
    count(*) FILTER (creators_claiming > 1) AS shared_touches, sum(cost_eur) AS cost_eur,
    sum(weighted_cost_eur) AS weighted_cost_eur
FROM attribution_facts GROUP BY ALL
