SELECT
    warehouse_id,
    date_trunc('month', delivered)::DATE AS month,
    count(*) AS shipments,
    avg(ship_date - placed) AS avg_handling_days,
    avg(picked_up - ship_date) AS avg_dock_days,
    avg(delivered - picked_up) AS avg_transit_days,
    avg(delivered - placed) AS avg_cycle_days,
    max(delivered - placed)::INT AS max_cycle_days
FROM (
    SELECT *, picked_up_ts::DATE AS picked_up, delivered_ts::DATE AS delivered, (
        SELECT min(order_date) FROM stg_sales_orders WHERE order_id = f.order_id AND product_sku = f.product_sku
    ) AS placed
    FROM fact_shipment_fulfillment f
)
WHERE placed <= ship_date AND ship_date <= picked_up AND picked_up <= delivered
GROUP BY ALL
