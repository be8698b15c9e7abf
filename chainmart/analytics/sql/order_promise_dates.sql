-- A SKU's lines and its lots of supply are each laid end to end. A line takes what it overlaps.
WITH lots AS (
    SELECT *, sum(units) OVER (PARTITION BY product_sku ORDER BY is_inbound, ready ROWS UNBOUNDED PRECEDING) AS lot_end
    FROM (
        SELECT product_sku, false AS is_inbound, DATE '2025-12-31' AS ready, stock AS units FROM available_stock
        UNION ALL
        SELECT product_sku, true, greatest(requested_delivery_date, DATE '2025-12-31'), ordered_qty
        FROM stg_purchase_orders
        WHERE ascii_lower(po_status) = 'open' AND requested_delivery_date IS NOT NULL
    )
    WHERE units > 0
), queue AS (
    SELECT
        *,
        sum(open_units) OVER (
            PARTITION BY product_sku
            ORDER BY requested_ship_date NULLS LAST, order_id NULLS LAST, order_line_id NULLS LAST
        ) AS line_end
    FROM open_order_lines
), takings AS (
    SELECT
        queue.*, is_inbound, ready, least(line_end, lot_end) - greatest(line_end - open_units, lot_end - units) AS taken
    FROM queue
    LEFT JOIN lots
        ON queue.product_sku = lots.product_sku AND lot_end > line_end - open_units AND lot_end - units < line_end
)
SELECT
    order_id, order_line_id, customer_id, product_sku, requested_ship_date, open_units,
    ifnull(sum(taken) FILTER (NOT is_inbound), 0)::DECIMAL(19,4) AS from_stock,
    ifnull(sum(taken) FILTER (is_inbound), 0)::DECIMAL(19,4) AS from_inbound,
    (open_units - from_stock - from_inbound)::DECIMAL(19,4) AS unfilled_units,
    if(unfilled_units = 0, max(ready), NULL) AS promise_date,
    if(promise_date < requested_ship_date, 0, promise_date - requested_ship_date)::INT AS days_late
FROM takings
GROUP BY order_id, order_line_id, customer_id, product_sku, requested_ship_date, open_units
