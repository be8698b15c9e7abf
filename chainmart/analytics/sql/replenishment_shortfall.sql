SELECT
    latest.*, ifnull(ordered, 0)::DOUBLE AS open_qty, next_due_date,
    greatest(safety_stock_qty::DECIMAL(28,4) - available_qty - ifnull(ordered, 0), 0)::DOUBLE AS shortfall
FROM (
    SELECT DISTINCT ON (warehouse_id, product_sku)
        warehouse_id, product_sku, snapshot_date, available_qty, safety_stock_qty
    FROM stg_inventory_snapshots
    WHERE warehouse_id IS NOT NULL AND product_sku IS NOT NULL AND snapshot_date IS NOT NULL
    ORDER BY ALL DESC
) latest
LEFT JOIN (
    SELECT warehouse_id, product_sku, sum(ordered_qty) AS ordered, min(requested_delivery_date) AS next_due_date
    FROM stg_purchase_orders
    WHERE ascii_upper(po_status) = 'OPEN'
    GROUP BY ALL
) USING (warehouse_id, product_sku)
WHERE available_qty < safety_stock_qty
