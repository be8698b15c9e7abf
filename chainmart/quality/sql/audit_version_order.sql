SELECT table_name, record_id, line_id, date_text AS kept_text, latest_date
FROM (
    SELECT
        *,
        row_number() OVER (record ORDER BY date_text DESC NULLS LAST) AS position,
        max(to_day(date_text)) OVER record AS latest_date
    FROM (
        SELECT 'sales_orders_raw', order_id, order_line_id, order_date FROM sales_orders_raw
        UNION ALL SELECT 'purchase_orders_raw', po_id, po_line_id, po_create_date FROM purchase_orders_raw
        UNION ALL SELECT 'shipments_raw', shipment_id, NULL, ship_date FROM shipments_raw
    ) versions(table_name, record_id, line_id, date_text)
    WINDOW record AS (PARTITION BY table_name, record_id, line_id)
)
WHERE position = 1 AND to_day(date_text) IS DISTINCT FROM latest_date
