SELECT
    *,
    (received_qty::DECIMAL(19,4) - ordered_qty)::DECIMAL(19,4) AS qty_variance,
    (received_date - requested_delivery_date)::DOUBLE AS delivery_lag_days
FROM stg_purchase_orders
