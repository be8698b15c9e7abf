SELECT r.* REPLACE (
    translate(r.platform, ' ', '') AS platform,
    to_day(r.campaign_start_date) AS campaign_start_date,
    to_day(r.campaign_end_date) AS campaign_end_date,
    ifnull(sku.standard_value, r.product_sku) AS product_sku,
    if(r.channel = 'Social' AND to_number(r.budget) > 0, 'Paid Social', r.channel) AS channel,
    ifnull(re.standard_value, r.region) AS region,
    if(r.budget[1] BETWEEN '0' AND '9', to_number(r.budget), 0) AS budget,
    ascii_upper(r.currency) AS currency,
    replace(r.taxonomy_code, '-NAM', '-NA') AS taxonomy_code
)
FROM marketing_campaigns_raw r
LEFT JOIN stg_taxonomy_lookup sku ON sku.mapping_type = 'sku_normalization' AND sku.raw_value = r.product_sku
LEFT JOIN stg_taxonomy_lookup re ON re.mapping_type = 'region' AND re.raw_value = r.region
WHERE length(r.campaign_start_date) > 0
