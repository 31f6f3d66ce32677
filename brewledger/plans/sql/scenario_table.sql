-- Each paid channel's ratio under other definitions and margins.
-- uses: cac_ltv_analysis
WITH methods AS (
    SELECT channel,
        unnest(['loaded_projected', 'attributed_projected', 'loaded_observed_mature', 'attributed_observed_mature'])
            AS scenario_id,
        'method' AS scenario_group,
        unnest([ltv_projected_eur, ltv_projected_eur, ltv_mature_eur, ltv_mature_eur])
            / nullif(unnest([cac_loaded_eur, cac_eur, cac_loaded_eur, cac_eur]), 0) AS ratio
    FROM cac_ltv_analysis WHERE is_priced
), ranked AS (
    SELECT * EXCLUDE (place),
        if(ratio IS NULL, NULL, floor(avg(place) OVER (PARTITION BY scenario_id, ratio)))::INT AS ratio_rank
    FROM (SELECT *, row_number() OVER (PARTITION BY scenario_id ORDER BY ratio DESC NULLS LAST) AS place FROM methods)
)
SELECT *, count(DISTINCT ratio_rank) OVER own > 1 AS rank_changes,
    max(ratio) OVER own / nullif(min(ratio) OVER own, 0) - 1 AS variation,
    scenario_id = 'loaded_projected' AS is_reference
FROM ranked WINDOW own AS (PARTITION BY channel)
UNION ALL
SELECT channel, 'margin_' || margin, 'margin', ratio * margin / 100, NULL, NULL, NULL, false
FROM (SELECT *, unnest([10, 30, 50, 70]) AS margin FROM cac_ltv_analysis WHERE is_priced)
