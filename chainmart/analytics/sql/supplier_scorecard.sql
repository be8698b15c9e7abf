SELECT
    supplier_id,
    count(*) AS po_lines,
    count(*) FILTER (received) AS received_lines,
    count(*) FILTER (received AND delivery_lag_days <= 0) AS on_time_lines,
    count(*) FILTER (received AND delivery_lag_days <= 0 AND qty_variance >= 0) AS on_time_in_full_lines,
    avg(delivery_lag_days) FILTER (received) AS avg_lag_days,
    median(received_date - po_create_date) FILTER (received) AS median_lead_days,
    (SELECT max(lead_time_days) FROM dim_suppliers WHERE supplier_id = l.supplier_id) AS quoted_lead_days
FROM (
    SELECT *, requested_delivery_date IS NOT NULL AND received_date >= po_create_date AS received
    FROM fact_inbound_supply
) l
WHERE supplier_id IS NOT NULL
GROUP BY supplier_id
