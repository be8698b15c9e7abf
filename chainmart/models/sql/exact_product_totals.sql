WITH advertising AS (
    SELECT listing.product_sku, spend, clicks, conversions
    FROM stg_marketing_campaigns listing
    JOIN fact_marketing_performance USING (campaign_id)
)
SELECT
    *,
    (SELECT ifnull(sum(units), 0) FROM fact_commercial_sales WHERE product_sku = p.product_sku) AS total_units_sold,
    (SELECT ifnull(sum(available_qty), 0) FROM stg_inventory_snapshots WHERE product_sku = p.product_sku)
        AS total_inventory_available,
    (SELECT ifnull(sum(shipped_units), 0) FROM stg_shipments WHERE product_sku = p.product_sku) AS total_units_shipped,
    (SELECT ifnull(sum(spend), 0) FROM advertising WHERE product_sku = p.product_sku) AS total_marketing_spend,
    (SELECT ifnull(sum(clicks), 0) FROM advertising WHERE product_sku = p.product_sku) AS total_marketing_clicks,
    (SELECT ifnull(sum(conversions), 0) FROM advertising WHERE product_sku = p.product_sku)
        AS total_marketing_conversions
FROM dim_products p
