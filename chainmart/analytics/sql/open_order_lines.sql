SELECT
    order_id, order_line_id, customer_id, product_sku, order_date, requested_ship_date,
    (ordered_units::DECIMAL(19,4) - if(ship_date > DATE '2025-12-31', 0, ifnull(shipped_units, 0)))::DECIMAL(19,4)
        AS open_units
FROM stg_sales_orders
WHERE order_date <= DATE '2025-12-31' AND open_units > 0 AND (
    order_status IN ('OPEN', 'PART SHIPPED')
    OR (ship_date > DATE '2025-12-31' AND ifnull(order_status, '') <> 'CANCELLED')
)
