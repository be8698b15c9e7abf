SELECT
    partner_id AS supplier_id, partner_name AS supplier_name, region AS supplier_region,
    ifnull(co.standard_value, r.country) AS country, preferred_flag, to_number(r.lead_time_days) AS lead_time_days,
    r.active_flag
FROM partners_raw r
LEFT JOIN stg_taxonomy_lookup co ON co.mapping_type = 'country' AND co.raw_value = r.country
WHERE partner_type = 'supplier' AND (partner_id <> 'SUP-004' OR partner_name <> 'Orvlum Resin Mill')
