-- Daily shop demand, corrected inside stockouts.
-- uses: demand_grid detect_stockouts
SELECT grid.flavor, demand_date, shop_units,
    coalesce(unit_share * (sum(shop_units) OVER (PARTITION BY demand_date) - shop_units), shop_units)
        AS corrected_units,
    run.start_date AS stockout_start, EXISTS (
        FROM detect_stockouts AS near
        WHERE near.is_stockout AND near.flavor = grid.flavor
            AND demand_date BETWEEN near.start_date - 60 AND near.end_date + 60
    ) AS near_stockout
FROM demand_grid AS grid LEFT JOIN detect_stockouts AS run
    ON run.flavor = grid.flavor AND run.is_stockout AND demand_date BETWEEN run.start_date AND run.end_date
