SELECT DISTINCT ON (product_sku) * EXCLUDE (raw_rank, updated_ts)
FROM product_records
ORDER BY updated_ts::DATE DESC NULLS LAST, raw_rank DESC, unit_of_measure DESC
