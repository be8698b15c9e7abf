SELECT DISTINCT ON (po_id, po_line_id) r.* EXCLUDE (raw_rank) REPLACE (
    ifnull(sku.standard_value, r.product_sku) AS product_sku,
    ifnull(site.standard_value, r.warehouse_id) AS warehouse_id,
    to_day(r.po_create_date) AS po_create_date,
    to_day(r.requested_delivery_date) AS requested_delivery_date,
    to_day(r.received_date) AS received_date,
    ifnull(state.standard_value, ascii_upper(r.po_status)) AS po_status,
    to_number(r.ordered_qty) AS ordered_qty,
    to_number(r.received_qty) AS received_qty,
    to_number(r.unit_cost) AS unit_cost,
    ascii_upper(r.currency) AS currency
)
FROM (SELECT *, rank_rows(p) AS raw_rank FROM purchase_orders_raw p) r
LEFT JOIN stg_taxonomy_lookup sku ON sku.mapping_type = 'sku_normalization' AND sku.raw_value = r.product_sku
LEFT JOIN stg_taxonomy_lookup site ON site.mapping_type = 'warehouse_normalization' AND site.raw_value = r.warehouse_id
LEFT JOIN stg_taxonomy_lookup state
    ON state.mapping_type = 'status' AND state.domain = 'supply_chain'
    AND ascii_lower(state.raw_value) = ascii_lower(r.po_status)
ORDER BY r.po_create_date DESC NULLS LAST, raw_rank DESC, 4 DESC, 5 DESC, 9 DESC
