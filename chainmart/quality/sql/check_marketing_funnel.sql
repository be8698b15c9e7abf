SELECT * FROM stg_marketing_performance
WHERE impressions <= clicks OR clicks <= conversions OR impressions <= video_views
