-- The transitions of one chain per entry month, and of the chain called 'all'.
-- uses: journey_paths
WITH paths AS (
    SELECT *, unnest(['all', date_trunc('month', first_touch_date)::DATE::VARCHAR]) AS chain FROM journey_paths
), moves AS (
    SELECT chain, unnest(['(start)'] || channel_path) AS from_state,
        unnest(channel_path || [if(is_converter, '(conversion)', '(null)')]) AS to_state
    FROM paths
)
SELECT chain, from_state, to_state, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY chain, from_state) AS probability
FROM moves GROUP BY chain, from_state, to_state
