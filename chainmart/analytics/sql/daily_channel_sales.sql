WITH orders AS (
    SELECT channel, transaction_date, units
    FROM fact_commercial_sales
    LEFT JOIN dim_customers USING (customer_id)
    WHERE source_type = 'SALES_ORDER' AND transaction_date IS NOT NULL
), days AS (
    SELECT grid.channel, date_key, count(transaction_date) AS order_lines, ifnull(sum(units), 0) AS sold
    FROM (
        SELECT channel, unnest((SELECT list(date_key) FROM dim_dates)) AS date_key
        FROM (SELECT DISTINCT channel FROM orders)
    ) grid
    LEFT JOIN orders ON orders.channel IS NOT DISTINCT FROM grid.channel AND transaction_date = date_key
    GROUP BY ALL
)
SELECT
    d.channel, d.date_key, d.order_lines, d.sold::DOUBLE AS units,
    avg(d.sold) OVER (PARTITION BY d.channel ORDER BY d.date_key RANGE INTERVAL 27 DAYS PRECEDING) AS units_28_day_avg,
    earlier.sold::DOUBLE AS units_year_ago
FROM days d
LEFT JOIN days earlier ON earlier.channel IS NOT DISTINCT FROM d.channel AND earlier.date_key = d.date_key - 364
