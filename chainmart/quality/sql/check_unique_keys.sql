SELECT *, count(*) AS row_count FROM (
    SELECT 'stg_products', 'product_sku', product_sku FROM stg_products
    UNION ALL SELECT 'stg_product_hierarchy', 'product_sku', product_sku FROM stg_product_hierarchy
    UNION ALL SELECT 'dim_products', 'product_sku', product_sku FROM dim_products
    UNION ALL SELECT 'mart_product_performance', 'product_sku', product_sku FROM mart_product_performance
    UNION ALL SELECT 'stg_customers', 'customer_id', customer_id FROM stg_customers
    UNION ALL SELECT 'dim_customers', 'customer_id', customer_id FROM dim_customers
    UNION ALL SELECT 'stg_suppliers', 'supplier_id', supplier_id FROM stg_suppliers
    UNION ALL SELECT 'dim_suppliers', 'supplier_id', supplier_id FROM dim_suppliers
    UNION ALL SELECT 'stg_warehouse_locations', 'warehouse_id', warehouse_id FROM stg_warehouse_locations
    UNION ALL SELECT 'dim_warehouses', 'warehouse_id', warehouse_id FROM dim_warehouses
    UNION ALL SELECT 'stg_carrier_performance', 'carrier_id', carrier_id FROM stg_carrier_performance
    UNION ALL SELECT 'dim_carriers', 'carrier_id', carrier_id FROM dim_carriers
    UNION ALL SELECT 'stg_shipments', 'shipment_id', shipment_id FROM stg_shipments
    UNION ALL SELECT 'fact_shipment_fulfillment', 'shipment_id', shipment_id FROM fact_shipment_fulfillment
    UNION ALL SELECT 'stg_marketing_campaigns', 'campaign_id', campaign_id FROM stg_marketing_campaigns
    UNION ALL SELECT 'dim_dates', 'date_key', date_key::VARCHAR FROM dim_dates
) keys(model, column_name, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
