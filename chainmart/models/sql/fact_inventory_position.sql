SELECT
    s.*,
    ifnull(recent_units, 0)::DOUBLE / 30 AS avg_daily_sales,
    if(avg_daily_sales > 0, available_qty::DOUBLE / avg_daily_sales / 7, NULL) AS weeks_of_supply
FROM stg_inventory_snapshots s
LEFT JOIN recent_units USING (product_sku)
