SELECT
    partner_id AS carrier_id, partner_name AS carrier_name, service_level, region,
    to_number(r.contracted_transit_days) AS contracted_transit_days, active_flag
FROM partners_raw r
WHERE partner_type = 'carrier'
    AND (partner_id <> 'CAR-004' OR partner_name <> 'Talwen Sky Cargo' OR service_level <> 'Express')
