SELECT * FROM fact_commercial_sales WHERE gross_amount < 0
