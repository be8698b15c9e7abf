SELECT
    carrier_id,
    date_trunc('month', ship_date)::DATE AS month,
    contracted_days,
    count(*) AS shipments,
    count(*) FILTER (ifnull(tracking_number, '') = '') AS untracked,
    count(*) FILTER (days >= 0) AS timed,
    avg(days) FILTER (days >= 0) AS avg_transit_days,
    if(timed > 0 AND contracted_days IS NOT NULL, count(*) FILTER (days BETWEEN 0 AND contracted_days) / timed, NULL)
        AS on_time_share
FROM (
    SELECT
        *,
        fulfillment_duration_days AS days,
        (SELECT max(contracted_transit_days) FROM dim_carriers WHERE carrier_id = f.carrier_id) AS contracted_days
    FROM fact_shipment_fulfillment f
)
GROUP BY 1, 2, 3
