SELECT 'inventory_math' AS check_name, * FROM stg_inventory_snapshots
WHERE on_hand_qty::DECIMAL(19,4) - allocated_qty <> available_qty
UNION ALL
SELECT 'negative_stock', * FROM stg_inventory_snapshots WHERE list_min([on_hand_qty, allocated_qty, available_qty]) < 0
