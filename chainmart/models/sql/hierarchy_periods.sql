-- Every hierarchy period, cleaned, once per matching rule.
SELECT
    CASE
        WHEN sku.standard_value IS NOT NULL THEN sku.standard_value
        WHEN starts_with(r.product_sku, 'SKU-') THEN r.product_sku
        ELSE replace(r.product_sku, 'sku', 'SKU-')
    END AS product_sku,
    to_day(r.effective_start_date) AS effective_start_date,
    to_day(r.effective_end_date) AS effective_end_date,
    division,
    translate(brand_family_std, ' ', '') AS brand_family,
    translate(franchise_std, ' ', '') AS franchise,
    category_std AS category,
    sub_category_std AS sub_category,
    ascii_upper(status_std) AS lifecycle_status,
    ifnull(sku.standard_value, r.product_sku) AS mapped_sku,
    r.effective_start_date AS start_text,
    raw_rank
FROM (SELECT *, rank_rows(h) AS raw_rank FROM product_hierarchy_raw h) r
LEFT JOIN stg_taxonomy_lookup sku ON sku.mapping_type = 'sku_normalization' AND sku.raw_value = r.product_sku
