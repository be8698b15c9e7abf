SELECT
    product_sku, product_name, brand_family, franchise, category, sub_category, age_grade, division, lifecycle_status,
    unit_cost
FROM stg_products
LEFT JOIN (SELECT product_sku, division FROM stg_product_hierarchy) USING (product_sku)
