SELECT DISTINCT * FROM stg_carrier_performance
