-- Corrected monthly demand per flavour.
-- uses: demand_grid impute_demand
SELECT flavor, date_trunc('month', demand_date)::DATE AS month_start, starts_with(flavor, 'seasonal_') AS is_seasonal,
    sum(shop_units)::BIGINT AS shop_units, sum(shipped_units)::BIGINT AS shipped_units,
    sum(shop_units + shipped_units)::BIGINT AS units_observed,
    sum(if(stockout_start IS NULL, 0, corrected_units - shop_units)) AS units_lost,
    units_observed + units_lost AS units, units_lost > 0 AS has_stockout
FROM demand_grid JOIN impute_demand USING (flavor, demand_date, shop_units) GROUP BY flavor, month_start
