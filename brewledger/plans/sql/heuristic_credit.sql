-- Credit by first touch, by last touch and in equal parts.
-- uses: censor_window attribution_facts
WITH credits AS (
    SELECT channel, is_converter, unnest(['first_touch', 'last_touch', 'linear']) AS model,
        unnest([is_first_touch::INT, is_last_touch::INT, linear_credit]) AS credit
    FROM censor_window JOIN attribution_facts USING (touchpoint_id, channel) WHERE touch_role = 'journey'
)
SELECT *, 100 * raw_credit / nullif(sum(raw_credit) OVER (PARTITION BY model), 0) AS credit_pct
FROM (SELECT channel, model, sum(if(is_converter, credit, 0)) AS raw_credit FROM credits GROUP BY ALL)
