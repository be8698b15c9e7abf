SELECT * FROM stg_shipments WHERE nullif(tracking_number, '') IS NULL
