SELECT * REPLACE (
    to_day(r.performance_date) AS performance_date,
    translate(r.platform, ' ', '') AS platform,
    to_number(r.impressions) AS impressions,
    to_number(r.clicks) AS clicks,
    ifnull(to_number(r.video_views), 0) AS video_views,
    to_number(r.spend) AS spend,
    to_number(r.conversions) AS conversions,
    to_number(r.revenue) AS revenue,
    ascii_upper(r.currency) AS currency
)
FROM marketing_performance_raw r
WHERE length(r.performance_date) > 0
