SELECT *, count(*) AS row_count FROM (
    SELECT 'stg_retail_pos', retailer_id, week_start_date, product_sku FROM stg_retail_pos
    UNION ALL SELECT 'stg_marketing_performance', campaign_id, performance_date, platform FROM stg_marketing_performance
) keys(model, owner_id, grain_date, detail)
GROUP BY ALL
HAVING count(*) > 1
