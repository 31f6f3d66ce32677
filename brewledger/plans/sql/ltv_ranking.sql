-- Channels ranked by projected and by mature lifetime value.
-- uses: cohort_analysis
SELECT acquisition_channel, ltv_projected_eur, ltv_mature_eur,
    if(ltv_projected_eur IS NULL, NULL, floor(avg(by_projection) OVER (PARTITION BY ltv_projected_eur)))::INT
        AS projected_rank,
    if(ltv_mature_eur IS NULL, NULL, floor(avg(by_observation) OVER (PARTITION BY ltv_mature_eur)))::INT AS mature_rank,
    100 * (max(ltv_projected_eur) OVER () / nullif(min(ltv_projected_eur) OVER (), 0) - 1) AS spread_pct
FROM (
    SELECT *, row_number() OVER (ORDER BY ltv_projected_eur DESC NULLS LAST) AS by_projection,
        row_number() OVER (ORDER BY ltv_mature_eur DESC NULLS LAST) AS by_observation
    FROM cohort_analysis
)
