SELECT results.*, campaign_name, product_sku, channel, region, objective, budget
FROM stg_marketing_performance results
LEFT JOIN stg_marketing_campaigns USING (campaign_id)
