SELECT DISTINCT ON (order_id, order_line_id) * EXCLUDE (raw_rank, date_text)
FROM order_line_versions
ORDER BY date_text DESC NULLS LAST, raw_rank DESC, product_sku DESC
