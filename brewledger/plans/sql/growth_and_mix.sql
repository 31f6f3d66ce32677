-- Year-on-year growth and shares.
-- uses: revenue_analysis demand_analysis monthly_state
WITH monthly (metric, segment, month_start, amount) AS (
    SELECT unnest(['revenue', 'revenue_total']), unnest([revenue_channel, 'total']), month_start, revenue_eur
    FROM revenue_analysis
    UNION ALL
    SELECT unnest(['demand', 'demand_total']), unnest([flavor, 'total']), month_start, units FROM demand_analysis
    UNION ALL SELECT 'signups', 'total', month_start, 1 FROM monthly_state WHERE age = 0
    UNION ALL
    SELECT 'subscribers', 'total', month_start, 1 FROM monthly_state WHERE is_active_net AND month(month_start) = 8
    UNION ALL SELECT unnest(['demand_total', 'signups', 'subscribers']), 'total', NULL, 0
), totals AS (
    SELECT metric, segment, sum(if(month_start BETWEEN DATE '2025-09-01' AND DATE '2026-08-01', amount, 0)) AS recent,
        sum(if(month_start BETWEEN DATE '2024-09-01' AND DATE '2025-08-01', amount, 0)) AS previous,
        CASE WHEN metric <> 'subscribers'
            THEN sum(if(month_start BETWEEN DATE '2023-09-01' AND DATE '2026-08-01', amount, 0)) END AS history_total
    FROM monthly GROUP BY metric, segment
)
SELECT *, 100 * (recent / nullif(previous, 0) - 1) AS growth_pct,
    if(metric IN ('revenue', 'demand'), 100 * history_total / nullif(sum(history_total) OVER whole, 0), NULL)
        AS share_pct,
    if(metric IN ('revenue', 'demand'), 100 * recent / nullif(sum(recent) OVER whole, 0), NULL) AS recent_share_pct
FROM totals WINDOW whole AS (PARTITION BY metric)
