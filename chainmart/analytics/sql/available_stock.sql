SELECT product_sku, sum(available_qty) AS stock
FROM (
    SELECT DISTINCT ON (warehouse_id, product_sku) product_sku, available_qty
    FROM stg_inventory_snapshots
    WHERE snapshot_date <= DATE '2025-12-31' AND warehouse_id IS NOT NULL
    ORDER BY snapshot_date DESC, available_qty DESC
)
GROUP BY ALL
