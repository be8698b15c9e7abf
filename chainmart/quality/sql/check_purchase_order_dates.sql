SELECT * FROM stg_purchase_orders WHERE received_date < po_create_date
