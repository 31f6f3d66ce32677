-- Resolution rates per channel and month, inside and outside the tracking outage.
-- uses: clean_touches
WITH marked AS (
    SELECT channel, date_trunc('month', touchpoint_at)::DATE AS month_start, 100 * resolved_to_conversion::INT AS hit,
        touchpoint_at::DATE BETWEEN DATE '2025-01-15' AND DATE '2025-06-30' AS inside
    FROM clean_touches
), months AS (
    SELECT channel, month_start, count(*) AS touches, avg(hit) AS resolved_pct FROM marked GROUP BY ALL
), channels AS (
    SELECT channel, avg(hit) FILTER (inside) AS inside_pct, avg(hit) FILTER (NOT inside) AS outside_pct,
        100 * (inside_pct / nullif(outside_pct, 0) - 1) AS change_pct
    FROM marked GROUP BY channel
)
SELECT *, (
    SELECT 100 * (avg(hit) FILTER (inside) / nullif(avg(hit) FILTER (NOT inside), 0) - 1)
    FROM marked WHERE channel IN ('organic', 'podcast_ads', 'referral')
) AS control_change_pct
FROM months JOIN channels USING (channel)
