SELECT DISTINCT ON (mapped_sku) * EXCLUDE (mapped_sku, start_text, raw_rank)
FROM hierarchy_periods
ORDER BY start_text DESC NULLS LAST, raw_rank DESC, product_sku DESC
