WITH sent AS (
    SELECT order_id, product_sku, count(*) AS n, sum(shipped_units) AS units
    FROM stg_shipments
    WHERE order_id IS NOT NULL AND product_sku IS NOT NULL
    GROUP BY ALL
), booked AS (
    SELECT order_id, product_sku, count(*) AS n, sum(shipped_units) AS units
    FROM stg_sales_orders
    WHERE order_id IN (SELECT order_id FROM sent) AND product_sku IS NOT NULL
    GROUP BY ALL
)
SELECT
    order_id, product_sku, ifnull(booked.n, 0) AS order_lines, ifnull(sent.n, 0) AS shipments,
    ifnull(booked.units, 0)::DOUBLE AS order_units, ifnull(sent.units, 0)::DOUBLE AS shipment_units,
    CASE WHEN booked.n IS NULL THEN 'no_order_line' WHEN sent.n IS NULL THEN 'no_shipment' ELSE 'units_differ' END
        AS finding
FROM booked
FULL JOIN sent USING (order_id, product_sku)
WHERE ifnull(booked.units, 0) <> ifnull(sent.units, 0)
