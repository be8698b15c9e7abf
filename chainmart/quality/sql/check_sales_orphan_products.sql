SELECT * FROM fact_commercial_sales ANTI JOIN dim_products USING (product_sku)
