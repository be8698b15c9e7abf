SELECT
    *,
    (SELECT ifnull(sum(spend), 0) FROM stg_marketing_performance WHERE campaign_id = c.campaign_id)::DOUBLE AS spend,
    (
        SELECT ifnull(sum(f.spend), 0)
        FROM fact_marketing_performance f
        JOIN stg_marketing_campaigns USING (campaign_id)
        WHERE f.campaign_id = c.campaign_id
    )::DOUBLE AS counted_spend
FROM (
    SELECT campaign_id, count(*) AS listings, count(DISTINCT terms) AS variants
    FROM (SELECT * EXCLUDE (platform) FROM stg_marketing_campaigns) terms
    GROUP BY campaign_id
) c
WHERE campaign_id IS NOT NULL AND listings > 1
