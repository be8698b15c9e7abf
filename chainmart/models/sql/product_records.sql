-- Every product record, cleaned, once per combination of matching rules. A greater raw row has a greater raw_rank.
SELECT r.* EXCLUDE (cost_text) REPLACE (
    ifnull(sku.standard_value, r.product_sku) AS product_sku,
    translate(r.alt_sku, '-', '') AS alt_sku,
    translate(r.brand_family, ' ', '') AS brand_family,
    translate(r.franchise, ' ', '') AS franchise,
    replace(r.category, 'Play Sets', 'Playsets') AS category,
    replace(r.age_grade, 'Ages 4 and up', '4+') AS age_grade,
    ascii_upper(r.lifecycle_status) AS lifecycle_status,
    to_day(r.launch_date) AS launch_date,
    try_cast(round(to_number(r.cost_text), 2) AS DECIMAL(18,4)) AS unit_cost,
    ifnull(unit.standard_value, r.unit_of_measure) AS unit_of_measure
), to_utc(r.updated_at) AS updated_ts
FROM (
    SELECT *, replace(unit_cost, 'unknown', '0') AS cost_text, rank_rows(p) AS raw_rank
    FROM products_raw p
) r
LEFT JOIN stg_taxonomy_lookup sku ON sku.mapping_type = 'sku_normalization' AND sku.raw_value = r.product_sku
LEFT JOIN stg_taxonomy_lookup unit ON unit.mapping_type = 'uom' AND unit.raw_value = r.unit_of_measure
