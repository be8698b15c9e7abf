SELECT
    *,
    if(violations > 0, 'warn', 'pass') AS status,
    if(regexp_matches(model, '^(fact|mart)_') AND check_name NOT LIKE '%:%', least(violations, 5), violations)
        AS shown_rows
FROM (
    SELECT model, 'not_null:' || column_name, null_rows FROM check_not_null
    UNION ALL SELECT model, 'unique:' || column_name, (SELECT count(*) FROM check_unique_keys WHERE model = n.model)
        FROM check_not_null n
        WHERE model NOT LIKE 'stg%' OR (model, column_name) IN (
            ('stg_products', 'product_sku'), ('stg_product_hierarchy', 'product_sku'), ('stg_customers', 'customer_id'),
            ('stg_suppliers', 'supplier_id'), ('stg_warehouse_locations', 'warehouse_id'),
            ('stg_carrier_performance', 'carrier_id'), ('stg_shipments', 'shipment_id'),
            ('stg_marketing_campaigns', 'campaign_id')
        )
    UNION ALL SELECT 'stg_retail_pos', 'unique_combination', count(*)
        FROM check_composite_grain WHERE model = 'stg_retail_pos'
    UNION ALL SELECT 'stg_marketing_performance', 'unique_combination', count(*)
        FROM check_composite_grain WHERE model = 'stg_marketing_performance'
    UNION ALL SELECT 'stg_sales_orders', 'ship_lag', count(*)
        FROM check_order_ship_lag
    UNION ALL SELECT 'stg_retail_pos', 'negative_pos', count(*)
        FROM check_pos_negative_values
    UNION ALL SELECT 'stg_inventory_snapshots', 'inventory_math', count(*)
        FROM check_inventory_balances WHERE check_name = 'inventory_math'
    UNION ALL SELECT 'stg_inventory_snapshots', 'negative_stock', count(*)
        FROM check_inventory_balances WHERE check_name = 'negative_stock'
    UNION ALL SELECT 'stg_marketing_campaigns', 'start_after_end', count(*)
        FROM check_campaign_dates
    UNION ALL SELECT 'stg_marketing_performance', 'funnel_order', count(*)
        FROM check_marketing_funnel
    UNION ALL SELECT 'stg_purchase_orders', 'received_before_created', count(*)
        FROM check_purchase_order_dates
    UNION ALL SELECT 'stg_shipments', 'missing_tracking', count(*)
        FROM check_shipment_tracking
    UNION ALL SELECT 'stg_shipment_events', 'missing_time', count(*)
        FROM check_event_missing_times
    UNION ALL SELECT 'stg_shipment_events', 'event_sequence', count(*)
        FROM check_event_sequence
    UNION ALL SELECT 'fact_commercial_sales', 'negative_gross', count(*)
        FROM check_sales_negative_gross
    UNION ALL SELECT 'fact_commercial_sales', 'orphan_product', count(*)
        FROM check_sales_orphan_products
    UNION ALL SELECT 'fact_inventory_position', 'negative_available', count(*)
        FROM check_inventory_position WHERE check_name = 'negative_available'
    UNION ALL SELECT 'fact_inventory_position', 'supply_outlier', count(*)
        FROM check_inventory_position WHERE check_name = 'supply_outlier'
    UNION ALL SELECT 'fact_marketing_performance', 'click_spend_mismatch', count(*)
        FROM check_marketing_efficiency WHERE check_name = 'click_spend_mismatch'
    UNION ALL SELECT 'fact_marketing_performance', 'roi_outlier', count(*)
        FROM check_marketing_efficiency WHERE check_name = 'roi_outlier'
    UNION ALL SELECT 'fact_inbound_supply', 'over_receipt', count(*)
        FROM check_inbound_supply WHERE check_name = 'over_receipt'
    UNION ALL SELECT 'fact_inbound_supply', 'received_before_created', count(*)
        FROM check_inbound_supply WHERE check_name = 'received_before_created'
    UNION ALL SELECT 'fact_shipment_fulfillment', 'slow_fulfillment', count(*)
        FROM check_fulfillment_durations WHERE check_name = 'slow_fulfillment'
    UNION ALL SELECT 'fact_shipment_fulfillment', 'negative_duration', count(*)
        FROM check_fulfillment_durations WHERE check_name = 'negative_duration'
    UNION ALL SELECT 'mart_product_performance', 'cross_domain_orphan', count(*)
        FROM check_product_cross_domain
) checks(model, check_name, violations)
