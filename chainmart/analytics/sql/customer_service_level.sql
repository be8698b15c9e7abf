SELECT
    customer_id,
    channel,
    tier,
    count(DISTINCT order_id) AS order_count,
    count(*) AS order_lines,
    ifnull(sum(o.ordered_units), 0)::DOUBLE AS ordered_units,
    ifnull(sum(o.shipped_units), 0)::DOUBLE AS shipped_units,
    if(sum(o.ordered_units) > 0, ifnull(sum(o.shipped_units), 0)::DOUBLE / sum(o.ordered_units), NULL) AS fill_rate,
    count(*) FILTER (ship_date <= requested_ship_date) AS on_time_lines,
    count(*) FILTER (ship_date >= requested_ship_date + 7) AS week_late_lines
FROM stg_sales_orders o
LEFT JOIN dim_customers USING (customer_id)
WHERE customer_id IS NOT NULL AND ifnull(order_status, '') <> 'CANCELLED'
GROUP BY customer_id, channel, tier
