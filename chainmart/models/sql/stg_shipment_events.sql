SELECT * REPLACE (to_utc(r.event_timestamp) AS event_timestamp) FROM shipment_events_raw r
