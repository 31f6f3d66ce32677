-- Each touch once, with its normalised channel.
SELECT DISTINCT * REPLACE (
    coalesce(nullif(translate(lower(trim(channel, ' ')), '- ', '__'), ''), 'direct_unknown') AS channel
)
FROM marketing_touchpoints
