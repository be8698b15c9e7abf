WITH periods AS (
    SELECT
        warehouse_id, product_sku, snapshot_date AS from_date, lead(snapshot_date) OVER pair AS to_date,
        max(on_hand_qty) AS opening_qty, lead(max(on_hand_qty)) OVER pair AS closing_qty
    FROM stg_inventory_snapshots
    WHERE snapshot_date IS NOT NULL AND warehouse_id IS NOT NULL AND product_sku IS NOT NULL
    GROUP BY warehouse_id, product_sku, snapshot_date
    WINDOW pair AS (PARTITION BY warehouse_id, product_sku ORDER BY snapshot_date)
), flows AS (
    SELECT
        *,
        (
            SELECT ifnull(sum(received_qty), 0) FROM stg_purchase_orders
            WHERE warehouse_id = p.warehouse_id AND product_sku = p.product_sku
                AND received_date BETWEEN from_date + 1 AND to_date
        ) AS came,
        (
            SELECT ifnull(sum(shipped_units), 0) FROM stg_shipments
            WHERE warehouse_id = p.warehouse_id AND product_sku = p.product_sku
                AND ship_date BETWEEN from_date + 1 AND to_date
        ) AS went
    FROM periods p
    WHERE to_date IS NOT NULL
)
SELECT
    * EXCLUDE (came, went), came::DOUBLE AS received_qty, went::DOUBLE AS shipped_units,
    (went - came + closing_qty - opening_qty)::DOUBLE AS unexplained_qty
FROM flows
