SELECT
    from_location, to_location, count(*) AS legs, count(DISTINCT shipment_id) AS shipments, avg(hours) AS avg_hours,
    max(hours) AS max_hours
FROM (
    SELECT
        shipment_id,
        event_location AS from_location,
        lead(event_location) OVER journey AS to_location,
        date_diff('second', event_timestamp, lead(event_timestamp) OVER journey) / 3600 AS hours
    FROM (
        SELECT DISTINCT shipment_id, event_timestamp, event_location
        FROM stg_shipment_events
        WHERE shipment_id <> '' AND event_location <> '' AND event_timestamp IS NOT NULL
    )
    WINDOW journey AS (PARTITION BY shipment_id ORDER BY event_timestamp, event_location)
)
WHERE to_location IS NOT NULL
GROUP BY ALL
