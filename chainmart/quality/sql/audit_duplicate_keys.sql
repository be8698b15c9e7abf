-- Each table gives its list of keys, as the number of rows and of different rows of each.
SELECT
    table_name,
    ifnull(sum(key[1]), 0)::BIGINT AS row_count,
    ifnull(sum(key[2]), 0)::BIGINT AS distinct_rows,
    count(key) AS key_count,
    count(*) FILTER (key[1] > 1) AS repeated_keys,
    count(*) FILTER (key[2] > 1) AS conflicting_keys,
    ifnull(max(key[1]), 0) AS max_rows_per_key
FROM (SELECT table_name, unnest(ifnull(keys, [NULL])) AS key FROM (
    SELECT 'taxonomy_lookup_raw', list(key) FROM (
        SELECT [count(*), count(DISTINCT t)] AS key FROM taxonomy_lookup_raw t
        GROUP BY mapping_type, raw_value)
    UNION ALL SELECT 'products_raw', list(key) FROM (
        SELECT [count(*), count(DISTINCT t)] AS key FROM products_raw t
        GROUP BY product_sku)
    UNION ALL SELECT 'product_hierarchy_raw', list(key) FROM (
        SELECT [count(*), count(DISTINCT t)] AS key FROM product_hierarchy_raw t
        GROUP BY product_sku)
    UNION ALL SELECT 'partners_raw', list(key) FROM (
        SELECT [count(*), count(DISTINCT t)] AS key FROM partners_raw t
        GROUP BY partner_type, partner_id)
    UNION ALL SELECT 'sales_orders_raw', list(key) FROM (
        SELECT [count(*), count(DISTINCT t)] AS key FROM sales_orders_raw t
        GROUP BY order_id, order_line_id)
    UNION ALL SELECT 'retail_pos_raw', list(key) FROM (
        SELECT [count(*), count(DISTINCT t)] AS key FROM retail_pos_raw t
        GROUP BY retailer_id, week_start_date, product_sku)
    UNION ALL SELECT 'marketing_campaigns_raw', list(key) FROM (
        SELECT [count(*), count(DISTINCT t)] AS key FROM marketing_campaigns_raw t
        GROUP BY campaign_id)
    UNION ALL SELECT 'marketing_performance_raw', list(key) FROM (
        SELECT [count(*), count(DISTINCT t)] AS key FROM marketing_performance_raw t
        GROUP BY performance_date, campaign_id, platform)
    UNION ALL SELECT 'inventory_snapshots_raw', list(key) FROM (
        SELECT [count(*), count(DISTINCT t)] AS key FROM inventory_snapshots_raw t
        GROUP BY snapshot_date, warehouse_id, product_sku)
    UNION ALL SELECT 'purchase_orders_raw', list(key) FROM (
        SELECT [count(*), count(DISTINCT t)] AS key FROM purchase_orders_raw t
        GROUP BY po_id, po_line_id)
    UNION ALL SELECT 'shipments_raw', list(key) FROM (
        SELECT [count(*), count(DISTINCT t)] AS key FROM shipments_raw t
        GROUP BY shipment_id)
    UNION ALL SELECT 'shipment_events_raw', list(key) FROM (
        SELECT [count(*), count(DISTINCT t)] AS key FROM shipment_events_raw t
        GROUP BY shipment_id, event_timestamp)
) tables(table_name, keys))
GROUP BY ALL
