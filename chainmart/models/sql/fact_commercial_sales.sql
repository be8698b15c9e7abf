SELECT
    order_id AS transaction_id, 'SALES_ORDER' AS source_type, customer_id, product_sku, order_date AS transaction_date,
    ordered_units AS units, (ordered_units::DECIMAL(19,4) * unit_price)::DOUBLE AS gross_amount, currency
FROM stg_sales_orders
UNION ALL
SELECT retailer_id, 'POS', retailer_id, product_sku, week_start_date, pos_units, pos_sales::DOUBLE, currency
FROM stg_retail_pos
