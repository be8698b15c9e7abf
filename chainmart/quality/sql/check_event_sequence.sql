SELECT
    shipment_id,
    max(event_timestamp) FILTER (event_type = 'PICKED_UP') AS picked_up_ts,
    max(event_timestamp) FILTER (event_type = 'DELIVERED') AS delivered_ts
FROM stg_shipment_events
GROUP BY ALL
HAVING picked_up_ts >= delivered_ts
