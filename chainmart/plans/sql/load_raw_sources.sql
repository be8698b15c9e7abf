WITH partner_sources(partner_type, source, own_columns) AS (
    VALUES
        ('customer', 'customers_raw', ['channel', 'country', 'tier', 'parent_customer_id']),
        ('supplier', 'suppliers_raw', ['country', 'preferred_flag', 'lead_time_days']),
        ('warehouse', 'warehouse_locations_raw', ['country', 'warehouse_type', 'timezone']),
        ('carrier', 'carrier_performance_raw', ['service_level', 'contracted_transit_days'])
), source_cells(source, column_name, value) AS (
    SELECT table_name, column_name, value FROM raw_cells WHERE table_name <> 'partners_raw'
    UNION ALL
    SELECT
        source,
        if((partner_type, name) = ('supplier', 'region'), 'supplier_region', replace(name, 'partner', partner_type)),
        value
    FROM partners_raw UNPIVOT INCLUDE NULLS (value FOR name IN (columns(* EXCLUDE (partner_type))))
    JOIN partner_sources USING (partner_type)
    WHERE list_contains(own_columns || ['partner_id', 'partner_name', 'region', 'active_flag'], name)
)
SELECT
    source, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(*) FILTER (value = '') AS empty_count, max(length(value))::INT AS max_length
FROM source_cells
GROUP BY ALL
