SELECT DISTINCT ON (retailer_id, week_start_date, product_sku) * EXCLUDE (raw_rank)
FROM pos_week_versions
ORDER BY feed_date DESC NULLS LAST, raw_rank DESC
