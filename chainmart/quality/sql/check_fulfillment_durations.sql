SELECT 'slow_fulfillment' AS check_name, * FROM fact_shipment_fulfillment
WHERE delivered_ts > picked_up_ts + INTERVAL 30 DAYS
UNION ALL
SELECT 'negative_duration', * FROM fact_shipment_fulfillment WHERE delivered_ts < picked_up_ts
