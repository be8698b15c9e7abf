SELECT 'negative_available' AS check_name, * FROM fact_inventory_position WHERE available_qty < 0
UNION ALL
SELECT 'supply_outlier', f.*
FROM fact_inventory_position f
JOIN recent_units USING (product_sku)
WHERE recent_units > 0 AND (
    30 * available_qty::DECIMAL(28,4) > 730 * 7 * recent_units
    OR 30 * available_qty::DECIMAL(28,4) < -365 * 7 * recent_units
)
