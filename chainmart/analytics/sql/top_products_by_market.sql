SELECT
    source_type, region, channel, quarter, position, product_sku, brand_family, sold::DOUBLE AS units,
    if(market_sold > 0, sold::DOUBLE / market_sold, NULL) AS share
FROM (
    SELECT
        *,
        (row_number() OVER (market ORDER BY sold DESC, product_sku))::INT AS position,
        sum(sold) OVER market AS market_sold
    FROM (
        SELECT
            source_type, region, channel, date_trunc('quarter', transaction_date)::DATE AS quarter, product_sku,
            sum(units) AS sold
        FROM fact_commercial_sales
        LEFT JOIN dim_customers USING (customer_id)
        WHERE product_sku IS NOT NULL AND transaction_date IS NOT NULL AND units IS NOT NULL
        GROUP BY ALL
    )
    WINDOW market AS (PARTITION BY source_type, region, channel, quarter)
)
LEFT JOIN stg_products USING (product_sku)
WHERE position <= 10
