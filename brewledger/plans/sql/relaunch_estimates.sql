-- The difference in differences of each relaunched flavour, on its switch date and on every placebo date.
-- uses: sku_lineage demand_grid
WITH switches AS (
    SELECT flavor, max(launch_date) AS switch_date FROM sku_lineage
    WHERE product_type = 'capsule' AND is_relaunch_version AND flavor IS NOT NULL GROUP BY flavor
), controls AS (
    SELECT demand_date, sum(shop_units + shipped_units) AS control FROM demand_grid ANTI JOIN switches USING (flavor)
    WHERE NOT starts_with(flavor, 'seasonal_') GROUP BY demand_date
), tried AS (
    SELECT *, switch_date AS tried_date FROM switches
    UNION ALL
    SELECT * FROM (
        SELECT *, unnest(generate_series(DATE '2024-02-01', DATE '2026-04-30', INTERVAL 14 DAY))::DATE AS tried_date
        FROM switches
    ) WHERE abs(tried_date - switch_date) >= 120
), sums AS (
    SELECT flavor, switch_date, tried_date,
        sum(if(demand_date - tried_date BETWEEN -120 AND -1, shop_units + shipped_units, 0))::BIGINT AS treated_pre,
        sum(if(demand_date - tried_date BETWEEN 0 AND 119, shop_units + shipped_units, 0))::BIGINT AS treated_post,
        sum(if(demand_date - tried_date BETWEEN -120 AND -1, coalesce(control, 0), 0))::BIGINT AS control_pre,
        sum(if(demand_date - tried_date BETWEEN 0 AND 119, coalesce(control, 0), 0))::BIGINT AS control_post
    FROM tried JOIN demand_grid USING (flavor) LEFT JOIN controls USING (demand_date) GROUP BY ALL
)
SELECT *, CASE WHEN least(treated_pre, treated_post, control_pre, control_post) > 0
    THEN ln(treated_post / treated_pre) - ln(control_post / control_pre) END AS log_effect
FROM sums
