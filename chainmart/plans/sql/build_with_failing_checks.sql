-- ancestors lists, for each model, the models upstream of it that have a unique key to fail on.
WITH ancestors(model, names) AS (
    VALUES
        ('dim_products', ['stg_products', 'stg_product_hierarchy']),
        ('dim_customers', ['stg_customers']),
        ('dim_suppliers', ['stg_suppliers']),
        ('dim_warehouses', ['stg_warehouse_locations']),
        ('dim_carriers', ['stg_carrier_performance']),
        ('fact_shipment_fulfillment', ['stg_shipments']),
        ('fact_marketing_performance', ['stg_marketing_campaigns']),
        ('mart_product_performance',
            ['stg_products', 'stg_product_hierarchy', 'dim_products', 'stg_shipments', 'stg_marketing_campaigns'])
), judged AS (
    SELECT
        *,
        (SELECT count(*) FROM check_unique_keys WHERE model = m.model) AS repeats,
        EXISTS (SELECT 1 FROM check_unique_keys k WHERE list_contains(names, k.model)) AS held_back
    FROM model_sizes m
    LEFT JOIN ancestors USING (model)
)
SELECT
    model,
    CASE WHEN held_back THEN 'skipped' WHEN repeats > 0 THEN 'failed' ELSE 'passed' END AS status,
    if(held_back, NULL, row_count) AS row_count,
    if(held_back, NULL, repeats) AS repeated_keys
FROM judged
