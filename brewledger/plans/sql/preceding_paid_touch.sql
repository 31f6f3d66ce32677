-- Each free touch with the latest paid touch of its person up to that instant.
-- uses: clean_touches resolve_identity
WITH touches AS (SELECT * FROM clean_touches LEFT JOIN resolve_identity USING (customer_id))
SELECT unpaid.touchpoint_id, unpaid.customer_key, unpaid.channel, unpaid.touchpoint_at,
    paid.touchpoint_id AS paid_touchpoint_id, paid.channel AS paid_channel, paid.touchpoint_at AS paid_at,
    (epoch_us(unpaid.touchpoint_at) - epoch_us(paid.touchpoint_at)) / 1e6 AS gap_seconds
FROM (FROM touches WHERE NOT cost > 0) AS unpaid
LEFT JOIN (FROM touches WHERE cost > 0) AS paid
    ON paid.customer_key = unpaid.customer_key AND paid.touchpoint_at <= unpaid.touchpoint_at
QUALIFY row_number() OVER (PARTITION BY unpaid.touchpoint_id ORDER BY paid_at DESC, paid_touchpoint_id DESC) = 1
