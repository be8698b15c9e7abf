SELECT * FROM stg_retail_pos WHERE pos_units < 0 OR pos_sales < 0
