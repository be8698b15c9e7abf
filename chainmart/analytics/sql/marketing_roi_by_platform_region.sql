SELECT *, if(spend > 0, revenue / spend, NULL) AS roi, if(clicks > 0, spend / clicks, NULL) AS cost_per_click
FROM (
    SELECT
        p.currency,
        level,
        if(level LIKE 'platform%', p.platform, NULL) AS platform,
        if(level LIKE '%region', c.region, NULL) AS region,
        ifnull(sum(clicks), 0)::DOUBLE AS clicks,
        ifnull(sum(conversions), 0)::DOUBLE AS conversions,
        ifnull(sum(spend), 0)::DOUBLE AS spend,
        ifnull(sum(revenue), 0)::DOUBLE AS revenue
    FROM (
        SELECT *, unnest(['platform_region', 'platform', 'region', 'total']) AS level FROM stg_marketing_performance
    ) p
    LEFT JOIN campaign_records c USING (campaign_id)
    GROUP BY 1, 2, 3, 4
)
