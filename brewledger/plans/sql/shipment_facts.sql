-- Shipments of known subscriptions and products.
-- uses: subscription_dim sku_lineage
SELECT shipment_id, subscription_id, customer_key, acquisition_channel, tier, gifted, cohort_month,
    ship_date::DATE AS ship_date, date_trunc('month', ship_date)::DATE AS ship_month, capsule_sku, canonical_sku,
    flavor, version_number, was_relaunched, quantity, cost AS shipped_eur, on_time
FROM shipments JOIN subscription_dim USING (subscription_id) JOIN sku_lineage ON product_sku = capsule_sku
