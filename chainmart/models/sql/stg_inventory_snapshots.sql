SELECT DISTINCT ON (raw_key) * EXCLUDE (raw_rank, raw_key)
FROM stock_counts
ORDER BY raw_rank DESC
