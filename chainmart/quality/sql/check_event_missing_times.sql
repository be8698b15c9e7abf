SELECT * FROM stg_shipment_events WHERE event_type IN ('PICKED_UP', 'DELIVERED') AND event_timestamp IS NULL
