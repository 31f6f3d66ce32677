-- Each channel's removal effect per entry month.
-- uses: markov_removals journey_paths
WITH months AS (
    SELECT date_trunc('month', first_touch_date)::DATE AS entry_month, count(*) AS path_count,
        count(*) FILTER (is_converter) AS converter_count
    FROM journey_paths GROUP BY ALL
)
SELECT entry_month, channel, path_count, converter_count, base_probability, removal_effect, credit_pct
FROM months JOIN markov_removals ON chain = entry_month::VARCHAR
