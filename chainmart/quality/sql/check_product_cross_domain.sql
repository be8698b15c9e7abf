SELECT * FROM (
    SELECT
        *,
        EXISTS (SELECT 1 FROM fact_commercial_sales WHERE product_sku = m.product_sku) AS in_sales,
        EXISTS (SELECT 1 FROM fact_inventory_position WHERE product_sku = m.product_sku) AS in_inventory
    FROM mart_product_performance m
)
WHERE NOT in_sales OR NOT in_inventory
