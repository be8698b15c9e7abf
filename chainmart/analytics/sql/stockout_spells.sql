-- All dates of one spell share the next date with stock.
WITH days AS (
    SELECT warehouse_id, product_sku, snapshot_date, max(available_qty) AS available
    FROM stg_inventory_snapshots
    WHERE warehouse_id IS NOT NULL AND product_sku IS NOT NULL AND snapshot_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    empty.warehouse_id, empty.product_sku, min(empty.snapshot_date) AS first_date,
    max(empty.snapshot_date) AS last_date, count(*) AS snapshots, stocked.snapshot_date AS restocked_date,
    (restocked_date - first_date)::INT AS days_out
FROM (SELECT * FROM days WHERE available <= 0) empty
ASOF LEFT JOIN (SELECT * FROM days WHERE available > 0) stocked
    ON empty.warehouse_id = stocked.warehouse_id AND empty.product_sku = stocked.product_sku
    AND empty.snapshot_date < stocked.snapshot_date
GROUP BY empty.warehouse_id, empty.product_sku, stocked.snapshot_date
