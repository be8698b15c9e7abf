WITH stock AS (
    SELECT DISTINCT ON (warehouse_id, product_sku) product_sku, available_qty
    FROM stg_inventory_snapshots
    WHERE snapshot_date <= DATE '2025-12-31' AND warehouse_id IS NOT NULL
    ORDER BY snapshot_date DESC, available_qty DESC
), advertising AS (
    SELECT product_sku, spend, conversions
    FROM stg_marketing_performance
    JOIN campaign_records USING (campaign_id)
    WHERE performance_date <= DATE '2025-12-31'
), figures AS (
    SELECT
        product_sku,
        product_name,
        (SELECT ifnull(sum(available_qty), 0) FROM stock WHERE product_sku = p.product_sku)::DOUBLE
            AS current_available,
        (
            SELECT ifnull(sum(units), 0) FROM fact_commercial_sales
            WHERE product_sku = p.product_sku AND transaction_date BETWEEN DATE '2025-12-02' AND DATE '2025-12-31'
        )::DOUBLE AS units_30_days
    FROM stg_products p
    WHERE product_sku IS NOT NULL
)
SELECT
    *,
    if(units_30_days > 0, current_available / (units_30_days * 7 / 30), NULL) AS weeks_of_supply,
    (SELECT ifnull(sum(spend), 0) FROM advertising WHERE product_sku = f.product_sku)::DOUBLE AS marketing_spend,
    (SELECT ifnull(sum(conversions), 0) FROM advertising WHERE product_sku = f.product_sku)::DOUBLE
        AS marketing_conversions
FROM figures f
