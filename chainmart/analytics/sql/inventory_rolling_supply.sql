SELECT
    *,
    units_30_days / 30 AS avg_daily_sales,
    if(avg_daily_sales > 0, available_qty::DOUBLE / avg_daily_sales / 7, NULL) AS weeks_of_supply
FROM (
    SELECT snapshot_date, warehouse_id, product_sku, available_qty, (
        SELECT ifnull(sum(units), 0)::DOUBLE FROM fact_commercial_sales
        WHERE product_sku = s.product_sku AND transaction_date BETWEEN s.snapshot_date - 29 AND s.snapshot_date
    ) AS units_30_days
    FROM stg_inventory_snapshots s
)
