-- Touches, cost and people per channel and per status.
-- uses: attribution_facts
SELECT breakdown, segment, count(*) AS touches, count(*) - count(customer_key) AS orphan_touches,
    count(DISTINCT customer_key) AS people, sum(cost_eur) AS cost_eur, sum(weighted_cost_eur) AS weighted_cost_eur,
    avg(cost_eur) AS mean_cost_eur
FROM (
    SELECT *, unnest(['channel', 'status']) AS breakdown, unnest([channel, attribution_status]) AS segment
    FROM attribution_facts
)
GROUP BY ALL
