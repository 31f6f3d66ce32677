-- Each relaunched capsule beside the version before it.
-- uses: sku_lineage shop_lines shipment_facts
WITH sold AS (
    SELECT product_sku, sum(quantity) AS sold_units, sum(line_amount_eur) / nullif(sum(quantity), 0) AS realized
    FROM shop_lines GROUP BY ALL
), sent AS (
    SELECT capsule_sku AS product_sku, sum(quantity) AS sent_units FROM shipment_facts GROUP BY ALL
), versions AS (
    SELECT *, (coalesce(sold_units, 0) + coalesce(sent_units, 0))::BIGINT AS units
    FROM sku_lineage LEFT JOIN sold USING (product_sku) LEFT JOIN sent USING (product_sku)
)
SELECT later.product_sku, earlier.product_sku AS previous_sku, later.flavor, later.version_number,
    later.launch_date AS switch_date, earlier.list_price_eur AS old_list_eur, later.list_price_eur AS new_list_eur,
    earlier.realized AS old_realized_eur, later.realized AS new_realized_eur, earlier.units AS old_units,
    later.units AS new_units, 100 * (new_list_eur / nullif(old_list_eur, 0) - 1) AS list_change_pct,
    100 * (new_realized_eur / nullif(old_realized_eur, 0) - 1) AS realized_change_pct
FROM versions AS later JOIN versions AS earlier
    ON earlier.canonical_sku = later.canonical_sku AND earlier.version_number = later.version_number - 1
WHERE later.product_type = 'capsule'
