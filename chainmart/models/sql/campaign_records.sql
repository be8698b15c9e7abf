-- The greatest staged row of each campaign id.
SELECT DISTINCT ON (campaign_id) *
FROM stg_marketing_campaigns
WHERE campaign_id IS NOT NULL
ORDER BY ALL DESC NULLS LAST
