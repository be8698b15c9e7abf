SELECT * FROM (
    SELECT 'stg_products', 'product_sku', count(*)
        FROM stg_products WHERE product_sku IS NULL
    UNION ALL SELECT 'stg_product_hierarchy', 'product_sku', count(*)
        FROM stg_product_hierarchy WHERE product_sku IS NULL
    UNION ALL SELECT 'stg_retail_pos', 'product_sku', count(*)
        FROM stg_retail_pos WHERE product_sku IS NULL
    UNION ALL SELECT 'stg_inventory_snapshots', 'product_sku', count(*)
        FROM stg_inventory_snapshots WHERE product_sku IS NULL
    UNION ALL SELECT 'dim_products', 'product_sku', count(*)
        FROM dim_products WHERE product_sku IS NULL
    UNION ALL SELECT 'mart_product_performance', 'product_sku', count(*)
        FROM mart_product_performance WHERE product_sku IS NULL
    UNION ALL SELECT 'stg_customers', 'customer_id', count(*)
        FROM stg_customers WHERE customer_id IS NULL
    UNION ALL SELECT 'dim_customers', 'customer_id', count(*)
        FROM dim_customers WHERE customer_id IS NULL
    UNION ALL SELECT 'stg_suppliers', 'supplier_id', count(*)
        FROM stg_suppliers WHERE supplier_id IS NULL
    UNION ALL SELECT 'dim_suppliers', 'supplier_id', count(*)
        FROM dim_suppliers WHERE supplier_id IS NULL
    UNION ALL SELECT 'stg_inventory_snapshots', 'warehouse_id', count(*)
        FROM stg_inventory_snapshots WHERE warehouse_id IS NULL
    UNION ALL SELECT 'stg_warehouse_locations', 'warehouse_id', count(*)
        FROM stg_warehouse_locations WHERE warehouse_id IS NULL
    UNION ALL SELECT 'dim_warehouses', 'warehouse_id', count(*)
        FROM dim_warehouses WHERE warehouse_id IS NULL
    UNION ALL SELECT 'stg_carrier_performance', 'carrier_id', count(*)
        FROM stg_carrier_performance WHERE carrier_id IS NULL
    UNION ALL SELECT 'dim_carriers', 'carrier_id', count(*)
        FROM dim_carriers WHERE carrier_id IS NULL
    UNION ALL SELECT 'stg_shipments', 'shipment_id', count(*)
        FROM stg_shipments WHERE shipment_id IS NULL
    UNION ALL SELECT 'stg_shipment_events', 'shipment_id', count(*)
        FROM stg_shipment_events WHERE shipment_id IS NULL
    UNION ALL SELECT 'fact_shipment_fulfillment', 'shipment_id', count(*)
        FROM fact_shipment_fulfillment WHERE shipment_id IS NULL
    UNION ALL SELECT 'stg_marketing_campaigns', 'campaign_id', count(*)
        FROM stg_marketing_campaigns WHERE campaign_id IS NULL
    UNION ALL SELECT 'stg_marketing_performance', 'campaign_id', count(*)
        FROM stg_marketing_performance WHERE campaign_id IS NULL
    UNION ALL SELECT 'stg_taxonomy_lookup', 'mapping_type', count(*)
        FROM stg_taxonomy_lookup WHERE mapping_type IS NULL
    UNION ALL SELECT 'stg_taxonomy_lookup', 'raw_value', count(*)
        FROM stg_taxonomy_lookup WHERE raw_value IS NULL
    UNION ALL SELECT 'stg_taxonomy_lookup', 'standard_value', count(*)
        FROM stg_taxonomy_lookup WHERE standard_value IS NULL
    UNION ALL SELECT 'stg_product_hierarchy', 'effective_start_date', count(*)
        FROM stg_product_hierarchy WHERE effective_start_date IS NULL
    UNION ALL SELECT 'stg_sales_orders', 'order_id', count(*)
        FROM stg_sales_orders WHERE order_id IS NULL
    UNION ALL SELECT 'stg_sales_orders', 'order_line_id', count(*)
        FROM stg_sales_orders WHERE order_line_id IS NULL
    UNION ALL SELECT 'stg_retail_pos', 'retailer_id', count(*)
        FROM stg_retail_pos WHERE retailer_id IS NULL
    UNION ALL SELECT 'stg_retail_pos', 'week_start_date', count(*)
        FROM stg_retail_pos WHERE week_start_date IS NULL
    UNION ALL SELECT 'stg_marketing_campaigns', 'campaign_start_date', count(*)
        FROM stg_marketing_campaigns WHERE campaign_start_date IS NULL
    UNION ALL SELECT 'stg_marketing_performance', 'performance_date', count(*)
        FROM stg_marketing_performance WHERE performance_date IS NULL
    UNION ALL SELECT 'stg_inventory_snapshots', 'snapshot_date', count(*)
        FROM stg_inventory_snapshots WHERE snapshot_date IS NULL
    UNION ALL SELECT 'stg_purchase_orders', 'po_id', count(*)
        FROM stg_purchase_orders WHERE po_id IS NULL
    UNION ALL SELECT 'stg_purchase_orders', 'po_line_id', count(*)
        FROM stg_purchase_orders WHERE po_line_id IS NULL
    UNION ALL SELECT 'dim_dates', 'date_key', count(*)
        FROM dim_dates WHERE date_key IS NULL
) counts(model, column_name, null_rows)
