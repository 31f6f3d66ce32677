-- Each touch with its shared-code weight, linear credit and status.
-- uses: marketing_journeys clean_touches
WITH claimed AS (
    SELECT marketing_journeys.*, resolved_to_conversion, cost, (cost::DECIMAL(24, 6) * 1000000)::HUGEINT AS micros,
        if(customer_key IS NULL OR influencer_code IS NULL, 1, count(DISTINCT influencer_creator) OVER claim) AS n
    FROM marketing_journeys JOIN clean_touches USING (touchpoint_id, touchpoint_at)
    WINDOW claim AS (PARTITION BY customer_key, touchpoint_at::DATE, influencer_code)
)
SELECT touchpoint_id, customer_key, channel, influencer_code, influencer_creator, touchpoint_at,
    touchpoint_at::DATE AS touchpoint_date, journey_rank, journey_size, is_first_touch, is_last_touch,
    first_subscription_date, is_pre_conversion, resolved_to_conversion, cost AS cost_eur, n AS creators_claiming,
    ((20000 + n) // (2 * n)) / 10000 AS claim_weight,
    sign(micros) * ((abs(micros) + 50 * n) // (100 * n)) / 10000 AS weighted_cost_eur,
    ((2000000 + journey_size) // (2 * journey_size)) / 1000000 AS linear_credit,
    CASE WHEN customer_key IS NULL THEN 'unattributable' WHEN n > 1 THEN 'ambiguous_shared_code'
        WHEN channel = 'direct_unknown' THEN 'unattributable' ELSE 'attributable' END AS attribution_status
FROM claimed
