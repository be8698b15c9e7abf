SELECT 'received_before_created' AS check_name, * FROM fact_inbound_supply WHERE received_date < po_create_date
UNION ALL
SELECT 'over_receipt', * FROM fact_inbound_supply WHERE received_qty > 3 * ordered_qty::DECIMAL(28,4)
