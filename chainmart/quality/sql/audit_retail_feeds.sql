SELECT
    retailer_id,
    min(monday) AS first_week,
    max(monday) AS last_week,
    (max(monday) - min(monday)) // 7 + 1 - count(DISTINCT monday) AS skipped_weeks,
    count(*) AS reports,
    count(*) FILTER (figures > 1) AS restated_reports,
    count(*) FILTER (negative) AS negative_reports,
    avg(first_feed - week_start_date) AS avg_delay_days
FROM (
    SELECT
        retailer_id, week_start_date, product_sku, date_trunc('week', week_start_date)::DATE AS monday,
        count(DISTINCT pos_units) AS figures, bool_or(pos_units < 0) AS negative, min(feed_date) AS first_feed
    FROM pos_week_versions
    WHERE retailer_id IS NOT NULL AND week_start_date IS NOT NULL AND product_sku IS NOT NULL
    GROUP BY ALL
)
GROUP BY retailer_id
