SELECT DISTINCT ON (shipment_id) r.* EXCLUDE (raw_rank) REPLACE (
    ifnull(sku.standard_value, r.product_sku) AS product_sku,
    ifnull(site.standard_value, r.warehouse_id) AS warehouse_id,
    to_day(r.ship_date) AS ship_date,
    to_day(r.delivery_date) AS delivery_date,
    if(ascii_upper(r.shipment_status) = 'DELIVERED', 'Delivered', r.shipment_status) AS shipment_status,
    to_number(r.shipped_units) AS shipped_units,
    to_number(r.freight_cost) AS freight_cost,
    ascii_upper(r.currency) AS currency
)
FROM (SELECT *, rank_rows(s) AS raw_rank FROM shipments_raw s) r
LEFT JOIN stg_taxonomy_lookup sku ON sku.mapping_type = 'sku_normalization' AND sku.raw_value = r.product_sku
LEFT JOIN stg_taxonomy_lookup site ON site.mapping_type = 'warehouse_normalization' AND site.raw_value = r.warehouse_id
ORDER BY r.ship_date DESC NULLS LAST, raw_rank DESC, 4 DESC, 5 DESC
