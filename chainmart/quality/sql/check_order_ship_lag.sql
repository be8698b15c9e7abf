SELECT * FROM stg_sales_orders WHERE ship_date >= requested_ship_date + 7
