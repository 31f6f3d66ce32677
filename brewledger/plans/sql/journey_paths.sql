-- Each person's path of channels.
-- uses: censor_window marketing_journeys
SELECT customer_key, list(channel ORDER BY journey_rank) AS channel_path, count(*)::INT AS path_length, is_converter,
    min(touchpoint_date) AS first_touch_date
FROM censor_window JOIN marketing_journeys USING (touchpoint_id, customer_key, channel)
WHERE touch_role = 'journey' GROUP BY customer_key, is_converter
