SELECT *, date_diff('second', picked_up_ts, delivered_ts) / 86400 AS fulfillment_duration_days
FROM (
    SELECT
        *,
        (SELECT min(event_timestamp) FROM stg_shipment_events e
         WHERE e.shipment_id = s.shipment_id AND event_type = 'PICKED_UP') AS picked_up_ts,
        (SELECT max(event_timestamp) FROM stg_shipment_events e
         WHERE e.shipment_id = s.shipment_id AND event_type = 'DELIVERED') AS delivered_ts
    FROM stg_shipments s
)
