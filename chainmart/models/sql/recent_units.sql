SELECT product_sku, sum(units) AS recent_units
FROM fact_commercial_sales
WHERE transaction_date >= DATE '2025-12-31' - 30
GROUP BY ALL
