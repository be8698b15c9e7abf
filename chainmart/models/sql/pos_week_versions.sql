-- Every delivered point-of-sale week, cleaned, once per matching rule.
SELECT r.* REPLACE (
    to_day(r.week_start_date) AS week_start_date,
    ifnull(sku.standard_value, r.product_sku) AS product_sku,
    to_number(r.store_count) AS store_count,
    to_number(r.pos_units) AS pos_units,
    to_number(r.pos_sales) AS pos_sales,
    ifnull(to_number(r.on_hand_units), 0) AS on_hand_units,
    to_number(r.on_order_units) AS on_order_units,
    ascii_upper(r.currency) AS currency,
    to_day(r.feed_date) AS feed_date
)
FROM (SELECT *, rank_rows(p) AS raw_rank FROM retail_pos_raw p) r
LEFT JOIN stg_taxonomy_lookup sku ON sku.mapping_type = 'sku_normalization' AND sku.raw_value = r.product_sku
