SELECT *, if(violations > 0, severity, 'pass') AS status, violations AS stored_rows
FROM (
    SELECT 'order_customer_present', 'warn', count(*) FROM stg_sales_orders WHERE customer_id IS NULL
    UNION ALL SELECT 'tracking_unique', 'warn', count(*)
        FROM (SELECT 1 FROM stg_shipments GROUP BY tracking_number HAVING count(tracking_number) > 1)
    UNION ALL SELECT 'ship_lag_14', 'warn', count(*) FROM stg_sales_orders WHERE ship_date >= requested_ship_date + 14
    UNION ALL SELECT 'order_line_grain', 'fail', count(*)
        FROM (SELECT 1 FROM stg_sales_orders GROUP BY order_id, order_line_id HAVING count(*) > 1)
    UNION ALL SELECT 'stock_grain', 'fail', count(*)
        FROM (
            SELECT 1 FROM stg_inventory_snapshots GROUP BY snapshot_date, warehouse_id, product_sku HAVING count(*) > 1
        )
    UNION ALL SELECT 'shipped_before_ordered', 'fail', count(*)
        FROM stg_shipments s
        WHERE EXISTS (SELECT 1 FROM stg_sales_orders o WHERE o.order_id = s.order_id AND o.order_date > s.ship_date)
) checks(check_name, severity, violations)
