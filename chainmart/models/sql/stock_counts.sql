-- Every delivered stock count, cleaned, with the greatest value where several rules match. Equal raw rows merge.
SELECT DISTINCT ON (raw_rank) r.* REPLACE (
    to_day(r.snapshot_date) AS snapshot_date,
    ifnull(site.standard_value, r.warehouse_id) AS warehouse_id,
    ifnull(sku.standard_value, r.product_sku) AS product_sku,
    ifnull(to_number(r.on_hand_qty), 0) AS on_hand_qty,
    ifnull(to_number(r.allocated_qty), 0) AS allocated_qty,
    ifnull(to_number(r.available_qty), 0) AS available_qty,
    ifnull(to_number(r.in_transit_qty), 0) AS in_transit_qty,
    ifnull(to_number(r.safety_stock_qty), 0) AS safety_stock_qty,
    ifnull(unit.standard_value, r.unit_of_measure) AS unit_of_measure,
    if(ascii_upper(r.inventory_status) = 'AVAILABLE', 'Available', r.inventory_status) AS inventory_status
), [r.snapshot_date, r.warehouse_id, r.product_sku] AS raw_key
FROM (SELECT *, rank_rows(i) AS raw_rank FROM inventory_snapshots_raw i) r
LEFT JOIN stg_taxonomy_lookup site ON site.mapping_type = 'warehouse_normalization' AND site.raw_value = r.warehouse_id
LEFT JOIN stg_taxonomy_lookup sku ON sku.mapping_type = 'sku_normalization' AND sku.raw_value = r.product_sku
LEFT JOIN stg_taxonomy_lookup unit ON unit.mapping_type = 'uom' AND unit.raw_value = r.unit_of_measure
ORDER BY ALL DESC
