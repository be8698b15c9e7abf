SELECT * FROM stg_warehouse_locations
