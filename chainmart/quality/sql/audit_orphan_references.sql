SELECT *, count(*) AS row_count FROM (
    SELECT 'stg_sales_orders', 'product_sku', product_sku
        FROM stg_sales_orders ANTI JOIN stg_products USING (product_sku)
    UNION ALL SELECT 'stg_retail_pos', 'product_sku', product_sku
        FROM stg_retail_pos ANTI JOIN stg_products USING (product_sku)
    UNION ALL SELECT 'stg_inventory_snapshots', 'product_sku', product_sku
        FROM stg_inventory_snapshots ANTI JOIN stg_products USING (product_sku)
    UNION ALL SELECT 'stg_purchase_orders', 'product_sku', product_sku
        FROM stg_purchase_orders ANTI JOIN stg_products USING (product_sku)
    UNION ALL SELECT 'stg_shipments', 'product_sku', product_sku
        FROM stg_shipments ANTI JOIN stg_products USING (product_sku)
    UNION ALL SELECT 'stg_marketing_campaigns', 'product_sku', product_sku
        FROM stg_marketing_campaigns ANTI JOIN stg_products USING (product_sku)
    UNION ALL SELECT 'stg_sales_orders', 'customer_id', customer_id
        FROM stg_sales_orders ANTI JOIN dim_customers USING (customer_id)
    UNION ALL SELECT 'stg_shipments', 'customer_id', customer_id
        FROM stg_shipments ANTI JOIN dim_customers USING (customer_id)
    UNION ALL SELECT 'stg_inventory_snapshots', 'warehouse_id', warehouse_id
        FROM stg_inventory_snapshots ANTI JOIN dim_warehouses USING (warehouse_id)
    UNION ALL SELECT 'stg_purchase_orders', 'warehouse_id', warehouse_id
        FROM stg_purchase_orders ANTI JOIN dim_warehouses USING (warehouse_id)
    UNION ALL SELECT 'stg_shipments', 'warehouse_id', warehouse_id
        FROM stg_shipments ANTI JOIN dim_warehouses USING (warehouse_id)
    UNION ALL SELECT 'stg_purchase_orders', 'supplier_id', supplier_id
        FROM stg_purchase_orders ANTI JOIN dim_suppliers USING (supplier_id)
    UNION ALL SELECT 'stg_shipments', 'carrier_id', carrier_id
        FROM stg_shipments ANTI JOIN dim_carriers USING (carrier_id)
    UNION ALL SELECT 'stg_shipments', 'order_id', order_id
        FROM stg_shipments ANTI JOIN stg_sales_orders USING (order_id)
    UNION ALL SELECT 'stg_shipment_events', 'shipment_id', shipment_id
        FROM stg_shipment_events ANTI JOIN stg_shipments USING (shipment_id)
    UNION ALL SELECT 'stg_marketing_performance', 'campaign_id', campaign_id
        FROM stg_marketing_performance ANTI JOIN stg_marketing_campaigns USING (campaign_id)
) orphans(model, column_name, missing_value)
WHERE missing_value IS NOT NULL
GROUP BY ALL
