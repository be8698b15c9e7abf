SELECT * FROM stg_marketing_campaigns WHERE campaign_start_date > campaign_end_date
