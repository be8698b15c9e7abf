SELECT * FROM (
    SELECT 'stg_taxonomy_lookup', count(*) FROM stg_taxonomy_lookup
    UNION ALL SELECT 'stg_products', count(*) FROM stg_products
    UNION ALL SELECT 'stg_product_hierarchy', count(*) FROM stg_product_hierarchy
    UNION ALL SELECT 'stg_customers', count(*) FROM stg_customers
    UNION ALL SELECT 'stg_suppliers', count(*) FROM stg_suppliers
    UNION ALL SELECT 'stg_warehouse_locations', count(*) FROM stg_warehouse_locations
    UNION ALL SELECT 'stg_carrier_performance', count(*) FROM stg_carrier_performance
    UNION ALL SELECT 'stg_sales_orders', count(*) FROM stg_sales_orders
    UNION ALL SELECT 'stg_retail_pos', count(*) FROM stg_retail_pos
    UNION ALL SELECT 'stg_marketing_campaigns', count(*) FROM stg_marketing_campaigns
    UNION ALL SELECT 'stg_marketing_performance', count(*) FROM stg_marketing_performance
    UNION ALL SELECT 'stg_inventory_snapshots', count(*) FROM stg_inventory_snapshots
    UNION ALL SELECT 'stg_purchase_orders', count(*) FROM stg_purchase_orders
    UNION ALL SELECT 'stg_shipments', count(*) FROM stg_shipments
    UNION ALL SELECT 'stg_shipment_events', count(*) FROM stg_shipment_events
    UNION ALL SELECT 'dim_products', count(*) FROM dim_products
    UNION ALL SELECT 'dim_customers', count(*) FROM dim_customers
    UNION ALL SELECT 'dim_suppliers', count(*) FROM dim_suppliers
    UNION ALL SELECT 'dim_warehouses', count(*) FROM dim_warehouses
    UNION ALL SELECT 'dim_carriers', count(*) FROM dim_carriers
    UNION ALL SELECT 'dim_dates', count(*) FROM dim_dates
    UNION ALL SELECT 'fact_commercial_sales', count(*) FROM fact_commercial_sales
    UNION ALL SELECT 'fact_inventory_position', count(*) FROM fact_inventory_position
    UNION ALL SELECT 'fact_shipment_fulfillment', count(*) FROM fact_shipment_fulfillment
    UNION ALL SELECT 'fact_inbound_supply', count(*) FROM fact_inbound_supply
    UNION ALL SELECT 'fact_marketing_performance', count(*) FROM fact_marketing_performance
    UNION ALL SELECT 'mart_product_performance', count(*) FROM mart_product_performance
) sizes(model, row_count)
