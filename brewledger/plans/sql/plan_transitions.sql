-- Upgrades and downgrades between plans.
-- uses: subscription_months
WITH moves AS (
    SELECT later.subscription_id, earlier.plan_at_month AS from_plan, later.plan_at_month AS to_plan,
        earlier.contracted_mrr_eur AS old_mrr, later.contracted_mrr_eur AS new_mrr,
        unnest([if(later.is_upgrade_month, 'upgrade', NULL), if(later.is_downgrade_month, 'downgrade', NULL)])
            AS direction
    FROM subscription_months AS later JOIN subscription_months AS earlier
        ON earlier.subscription_id = later.subscription_id AND earlier.age = later.age - 1
)
SELECT direction, from_plan, to_plan, count(*) AS moves, count(DISTINCT subscription_id) AS subscription_count,
    avg(old_mrr) FILTER (old_mrr > 0 AND new_mrr > 0) AS mrr_before_eur,
    avg(new_mrr) FILTER (old_mrr > 0 AND new_mrr > 0) AS mrr_after_eur,
    CASE from_plan WHEN 'monthly' THEN 1 WHEN 'quarterly' THEN 3 WHEN 'annual' THEN 12 END AS from_months,
    CASE to_plan WHEN 'monthly' THEN 1 WHEN 'quarterly' THEN 3 WHEN 'annual' THEN 12 END AS to_months
FROM moves WHERE direction IS NOT NULL AND from_plan IS NOT NULL AND to_plan IS NOT NULL
GROUP BY direction, from_plan, to_plan
