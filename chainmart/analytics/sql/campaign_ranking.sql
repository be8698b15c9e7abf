SELECT
    campaign_id, campaign_name, c::DOUBLE AS conversions, s::DOUBLE AS spend, r::DOUBLE AS revenue,
    if(c > 0, s::DOUBLE / c, NULL) AS cost_per_conversion, if(s > 0, r::DOUBLE / s, NULL) AS roi,
    rank() OVER (ORDER BY c DESC) AS conversions_rank
FROM (
    SELECT campaign_id, ifnull(sum(conversions), 0) AS c, ifnull(sum(spend), 0) AS s, ifnull(sum(revenue), 0) AS r
    FROM stg_marketing_performance
    WHERE campaign_id IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN campaign_records USING (campaign_id)
