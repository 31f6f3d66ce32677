-- The gap in lifetime value between the best and the worst paid channel, by factor.
-- uses: cac_ltv_analysis
WITH factors AS (
    SELECT channel, ltv_projected_eur AS ltv, unnest(['arpu_eur', 'expected_months', 'ltv_projected_eur']) AS factor,
        unnest([arpu_eur, expected_months, ltv_projected_eur]) AS amount
    FROM cac_ltv_analysis WHERE is_priced AND ltv_projected_eur > 0
), gaps AS (
    SELECT factor AS driver, max(amount) / min(amount) - 1 AS spread,
        first(channel ORDER BY ltv DESC, channel) AS best_channel,
        first(channel ORDER BY ltv, channel) AS worst_channel,
        ln(first(amount ORDER BY ltv DESC, channel) / first(amount ORDER BY ltv, channel)) AS log_gap,
        100 * log_gap / nullif(ln(max(ltv) / min(ltv)), 0) AS gap_share_pct
    FROM factors GROUP BY factor
)
SELECT * FROM gaps
