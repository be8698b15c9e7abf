SELECT
    partner_id AS warehouse_id, partner_name AS warehouse_name, warehouse_type, region,
    ifnull(co.standard_value, r.country) AS country, timezone, r.active_flag
FROM partners_raw r
LEFT JOIN stg_taxonomy_lookup co ON co.mapping_type = 'country' AND co.raw_value = r.country
WHERE partner_type = 'warehouse' AND partner_id <> 'WH001'
