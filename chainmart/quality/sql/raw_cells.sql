-- Every cell of every extract.
SELECT 'taxonomy_lookup_raw' AS table_name, *
FROM taxonomy_lookup_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (columns(*)))
UNION ALL
SELECT 'products_raw' AS table_name, *
FROM products_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (columns(*)))
UNION ALL
SELECT 'product_hierarchy_raw' AS table_name, *
FROM product_hierarchy_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (columns(*)))
UNION ALL
SELECT 'partners_raw' AS table_name, *
FROM partners_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (columns(*)))
UNION ALL
SELECT 'sales_orders_raw' AS table_name, *
FROM sales_orders_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (columns(*)))
UNION ALL
SELECT 'retail_pos_raw' AS table_name, *
FROM retail_pos_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (columns(*)))
UNION ALL
SELECT 'marketing_campaigns_raw' AS table_name, *
FROM marketing_campaigns_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (columns(*)))
UNION ALL
SELECT 'marketing_performance_raw' AS table_name, *
FROM marketing_performance_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (columns(*)))
UNION ALL
SELECT 'inventory_snapshots_raw' AS table_name, *
FROM inventory_snapshots_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (columns(*)))
UNION ALL
SELECT 'purchase_orders_raw' AS table_name, *
FROM purchase_orders_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (columns(*)))
UNION ALL
SELECT 'shipments_raw' AS table_name, *
FROM shipments_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (columns(*)))
UNION ALL
SELECT 'shipment_events_raw' AS table_name, *
FROM shipment_events_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (columns(*)))
