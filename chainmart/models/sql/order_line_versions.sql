-- Every delivered order line, cleaned, once per matching rule.
SELECT r.* REPLACE (
    ifnull(sku.standard_value, r.product_sku) AS product_sku,
    to_day(r.order_date) AS order_date,
    to_day(r.requested_ship_date) AS requested_ship_date,
    to_day(r.ship_date) AS ship_date,
    ascii_upper(r.order_status) AS order_status,
    if(r.ordered_units[1] BETWEEN '0' AND '9', to_number(r.ordered_units), to_number(r.shipped_units)) AS ordered_units,
    to_number(r.shipped_units) AS shipped_units,
    to_number(r.unit_price) AS unit_price,
    ascii_upper(r.currency) AS currency
), r.order_date AS date_text
FROM (SELECT *, rank_rows(o) AS raw_rank FROM sales_orders_raw o) r
LEFT JOIN stg_taxonomy_lookup sku ON sku.mapping_type = 'sku_normalization' AND sku.raw_value = r.product_sku
